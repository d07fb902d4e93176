-- uses: typed_deals, clean_deals, enriched_deals, clean_spend, source_money
-- The ten sources with the highest spend per paying deal row (CAC > 0 only).
WITH c AS (
    SELECT source, customers, spend,
           CASE WHEN customers > 0 THEN spend::DOUBLE / customers ELSE 0.0 END AS cac
    FROM source_money
)
SELECT (row_number() OVER (ORDER BY cac DESC, source ASC NULLS LAST))::INTEGER AS position, source, customers, spend, cac
FROM c WHERE cac > 0 ORDER BY position LIMIT 10
