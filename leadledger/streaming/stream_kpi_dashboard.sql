-- uses: typed_deals, clean_deals, enriched_deals, clean_spend, kpi_dashboard
-- The streamed dashboard equals the batch dashboard over all rows.
SELECT * FROM kpi_dashboard
