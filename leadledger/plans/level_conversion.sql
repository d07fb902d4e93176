-- uses: typed_deals, clean_deals, enriched_deals, level_value_score
-- Conversion of the recognised levels in value-score order.
SELECT (row_number() OVER (ORDER BY position))::INTEGER AS position, level, conversion_pct
FROM level_value_score WHERE row_kind = 'detail' AND level <> 'Undefined'
