-- uses: clean_deals, enriched_deals
-- Deals, payments and conversion per owner of the lead and owner of the deal.
WITH firsts AS (
    SELECT contact_id, coalesce(contact_owner_name, 'Unknown') AS contact_owner
    FROM crm_contacts WHERE contact_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY row_seq) = 1
),
pairs AS (
    SELECT f.contact_owner, d.deal_owner_name AS deal_owner, count(*) AS deals,
           count(*) FILTER (WHERE d.is_paid) AS paid,
           coalesce(sum(d.initial_amount_paid), 0)::DECIMAL(18,2) AS revenue
    FROM enriched_deals AS d LEFT JOIN firsts AS f ON d.contact_name = f.contact_id GROUP BY 1, 2
)
SELECT *, 100.0::DOUBLE * paid / deals AS conversion_pct,
       100.0::DOUBLE * deals / sum(deals) OVER (PARTITION BY contact_owner) AS lead_share_pct
FROM pairs
