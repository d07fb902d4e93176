-- uses: enriched_deals
-- Per creation month: deals, paid deals, revenue and conversion of that cohort.
WITH m AS (
    SELECT date_trunc('month', created_time)::DATE AS month, deal_id, is_paid, initial_amount_paid
    FROM enriched_deals WHERE created_time IS NOT NULL
),
cal AS (
    SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM m
    HAVING count(*) > 0
),
g AS (
    SELECT cal.month, count(m.deal_id) AS deals, count(*) FILTER (WHERE m.is_paid) AS paid,
           coalesce(sum(m.initial_amount_paid), 0)::DECIMAL(18,2) AS revenue
    FROM cal LEFT JOIN m ON m.month = cal.month GROUP BY cal.month
)
SELECT month AS month_start, deals::BIGINT AS deals, paid::BIGINT AS paid, revenue,
       round_even(CASE WHEN deals <> 0 THEN 100 * paid::DOUBLE / deals END * 100, 0) / 100 AS conversion_pct
FROM g
