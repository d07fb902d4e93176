-- uses: typed_deals, clean_deals, enriched_deals, geo_report
-- Deals and revenue of the ten known cities with most revenue.
SELECT (row_number() OVER (ORDER BY revenue DESC, city ASC NULLS LAST))::INTEGER AS position, city, deals, revenue
FROM geo_report WHERE row_kind = 'detail' ORDER BY position LIMIT 10
