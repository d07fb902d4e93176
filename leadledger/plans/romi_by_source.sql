-- uses: enriched_deals, clean_spend, source_money
-- ROMI per source (null at zero spend), best first, plus a total row last.
WITH detail AS (
    SELECT 'detail' AS row_kind, source, revenue, spend,
           CASE WHEN spend <> 0 THEN 100 * (revenue - spend)::DOUBLE / spend::DOUBLE END AS romi_pct
    FROM source_money
),
total AS (
    SELECT 'total' AS row_kind, NULL::VARCHAR AS source,
           coalesce(sum(revenue), 0)::DECIMAL(18,2) AS revenue,
           coalesce(sum(spend), 0)::DECIMAL(18,2) AS spend
    FROM detail
)
SELECT (row_number() OVER (ORDER BY romi_pct DESC NULLS LAST, source ASC NULLS LAST))::INTEGER AS position,
       row_kind, source, revenue, spend, romi_pct
FROM detail
UNION ALL
SELECT ((SELECT count(*) FROM detail) + 1)::INTEGER, row_kind, source, revenue, spend,
       CASE WHEN spend <> 0 THEN 100 * (revenue - spend)::DOUBLE / spend::DOUBLE END
FROM total
