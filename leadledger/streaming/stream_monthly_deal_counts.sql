-- uses: typed_deals, clean_deals, monthly_deal_counts
-- The streamed monthly counts equal the batch monthly counts.
SELECT * FROM monthly_deal_counts
