-- uses: enriched_deals, clean_spend
-- Revenue, paying deal rows and spend per source on either side; 0 when absent.
WITH r AS (
    SELECT source, sum(initial_amount_paid) AS revenue, count(*) FILTER (WHERE is_paid) AS customers
    FROM enriched_deals WHERE source IS NOT NULL GROUP BY source
),
s AS (SELECT source, sum(spend) AS spend FROM clean_spend GROUP BY source)
SELECT
    coalesce(r.source, s.source) AS source,
    coalesce(r.revenue, 0)::DECIMAL(18,2) AS revenue,
    coalesce(r.customers, 0)::BIGINT AS customers,
    coalesce(s.spend, 0)::DECIMAL(18,2) AS spend
FROM r FULL OUTER JOIN s ON r.source = s.source
