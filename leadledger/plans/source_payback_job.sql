-- uses: typed_deals, clean_deals, enriched_deals, clean_spend, source_money, romi_by_source
-- The written payback report holds the ROMI-per-source rows.
SELECT * FROM romi_by_source
