-- uses: enriched_deals, clean_spend
-- The spend of a source and month, shared equally by its deals.
WITH spent AS (
    SELECT source, date_trunc('month', spend_date) AS month, sum(spend)::DOUBLE AS spend FROM clean_spend GROUP BY ALL
),
cost AS (
    SELECT row_seq, coalesce(spend / count(*) OVER (PARTITION BY d.source, date_trunc('month', created_time)), 0) AS cost
    FROM enriched_deals AS d LEFT JOIN spent AS s ON s.source = d.source AND s.month = date_trunc('month', created_time)
)
SELECT row_seq, deal_id, source, created_time, is_paid, initial_amount_paid, cost AS acquisition_cost,
       initial_amount_paid::DOUBLE - cost AS margin
FROM enriched_deals JOIN cost USING (row_seq)
