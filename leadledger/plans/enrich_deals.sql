-- uses: typed_deals, clean_deals, enriched_deals
-- The labels shared by the deal reports, per cleaned deal.
SELECT row_seq, deal_id, is_paid, level_clean, city_clean, product_clean FROM enriched_deals
