-- uses: clean_contacts, enriched_deals
-- Per contact owner: contacts, sales, conversion, shares, revenue, average check; total last.
WITH c AS (SELECT contact_owner_name AS owner, count(*) AS contacts FROM clean_contacts GROUP BY 1),
d AS (
    SELECT deal_owner_name AS owner, count(*) FILTER (WHERE is_paid) AS sales,
           sum(initial_amount_paid) AS revenue
    FROM enriched_deals WHERE deal_owner_name IS NOT NULL GROUP BY 1
),
g AS (
    SELECT (SELECT count(*) FROM clean_contacts) AS all_contacts,
           (SELECT coalesce(sum(initial_amount_paid), 0) FROM enriched_deals
            WHERE deal_owner_name IS NOT NULL) AS total_revenue
),
j AS (
    SELECT c.owner, c.contacts::BIGINT AS contacts, coalesce(d.sales, 0)::BIGINT AS sales,
           coalesce(d.revenue, 0)::DECIMAL(18,2) AS revenue
    FROM c LEFT JOIN d ON c.owner = d.owner
),
detail AS (
    SELECT 'detail' AS row_kind, owner,
           CASE WHEN owner IN ('False', 'nan', 'None', '') THEN 'Undefined' ELSE owner END AS owner_label,
           contacts, sales,
           CASE WHEN contacts <> 0 THEN 100 * sales::DOUBLE / contacts END AS conversion_pct,
           100 * contacts::DOUBLE / g.all_contacts AS contact_share_pct,
           CASE WHEN g.total_revenue <> 0 THEN 100 * revenue::DOUBLE / g.total_revenue::DOUBLE ELSE 0.0 END
               AS revenue_share_pct,
           revenue,
           CASE WHEN sales > 0 THEN revenue::DOUBLE / sales ELSE 0.0 END AS avg_check
    FROM j, g
)
SELECT (row_number() OVER (ORDER BY revenue DESC, owner ASC NULLS LAST))::INTEGER AS position,
       row_kind, owner, owner_label, contacts, sales, conversion_pct, contact_share_pct,
       revenue_share_pct, revenue, avg_check, revenue_share_pct - contact_share_pct AS efficiency
FROM detail
UNION ALL
SELECT ((SELECT count(*) FROM detail) + 1)::INTEGER, 'total', NULL, NULL, g.all_contacts::BIGINT,
       s.sales::BIGINT,
       CASE WHEN g.all_contacts <> 0 THEN 100 * s.sales::DOUBLE / g.all_contacts ELSE 0.0 END,
       100.0, 100.0, g.total_revenue::DECIMAL(18,2),
       CASE WHEN s.sales > 0 THEN g.total_revenue::DOUBLE / s.sales ELSE 0.0 END, NULL::DOUBLE
FROM g, (SELECT coalesce(sum(sales), 0) AS sales FROM detail) AS s
