-- uses: typed_deals, clean_deals, enriched_deals, clean_spend, source_money, romi_by_source
-- The ten sources with the best defined ROMI, and whether each pays back.
SELECT (row_number() OVER (ORDER BY romi_pct DESC, source ASC NULLS LAST))::INTEGER AS position,
       source, romi_pct, romi_pct > 0 AS positive
FROM romi_by_source WHERE row_kind = 'detail' AND romi_pct IS NOT NULL
ORDER BY position LIMIT 10
