-- uses: enriched_deals
-- Top 15 cities by revenue, the other cities, unknown, and a total.
WITH known AS (
    SELECT city_clean AS city, count(deal_id) AS deals, count(*) FILTER (WHERE is_paid) AS paid,
           coalesce(sum(initial_amount_paid), 0) AS revenue
    FROM enriched_deals WHERE lower(city_clean) <> 'unknown' GROUP BY 1
),
ranked AS (SELECT *, row_number() OVER (ORDER BY revenue DESC, city ASC) AS rk FROM known),
parts AS (
    SELECT 'detail' AS row_kind, city, deals, paid, revenue, rk AS ord FROM ranked WHERE rk <= 15
    UNION ALL
    SELECT 'others', NULL, sum(deals), sum(paid), sum(revenue), 16 FROM ranked WHERE rk > 15
    HAVING count(*) > 0
    UNION ALL
    SELECT 'unknown', 'Unknown', count(deal_id), count(*) FILTER (WHERE is_paid),
           coalesce(sum(initial_amount_paid), 0), 17
    FROM enriched_deals WHERE lower(city_clean) = 'unknown' HAVING count(*) > 0
)
SELECT (row_number() OVER (ORDER BY ord))::INTEGER AS position, row_kind, city, deals::BIGINT AS deals,
       paid::BIGINT AS paid,
       round_even(CASE WHEN deals <> 0 THEN 100 * paid::DOUBLE / deals END * 100, 0) / 100 AS conversion_pct,
       revenue::DECIMAL(18,2) AS revenue
FROM parts
UNION ALL
SELECT ((SELECT count(*) FROM parts) + 1)::INTEGER, 'total', NULL, count(deal_id)::BIGINT,
       (count(*) FILTER (WHERE is_paid))::BIGINT,
       CASE WHEN count(deal_id) <> 0 THEN (count(*) FILTER (WHERE is_paid))::DOUBLE / count(deal_id) * 100
            ELSE 0.0 END,
       coalesce(sum(initial_amount_paid), 0)::DECIMAL(18,2)
FROM enriched_deals
