-- uses: clean_contacts, enriched_deals
-- Contact -> deal -> payment funnel per owner name, most paid deals first.
WITH c AS (SELECT contact_owner_name AS owner, count(*) AS contacts FROM clean_contacts GROUP BY 1),
d AS (
    SELECT deal_owner_name AS owner, count(DISTINCT deal_id) AS deals,
           count(DISTINCT CASE WHEN is_paid THEN deal_id END) AS paid
    FROM enriched_deals WHERE deal_owner_name IS NOT NULL GROUP BY 1
),
j AS (
    SELECT coalesce(c.owner, d.owner) AS owner, coalesce(c.contacts, 0)::BIGINT AS contacts,
           coalesce(d.deals, 0)::BIGINT AS deals, coalesce(d.paid, 0)::BIGINT AS paid
    FROM c FULL OUTER JOIN d ON c.owner = d.owner
)
SELECT (row_number() OVER (ORDER BY paid DESC, owner ASC NULLS LAST))::INTEGER AS position,
       owner, contacts, deals, paid,
       CASE WHEN contacts <> 0 THEN 100 * deals::DOUBLE / contacts END AS deal_rate_pct,
       CASE WHEN deals <> 0 THEN 100 * paid::DOUBLE / deals END AS paid_rate_pct
FROM j
