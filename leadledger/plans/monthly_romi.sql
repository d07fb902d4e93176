-- uses: clean_deals, clean_spend
-- Revenue of deals created in a month, spend dated in it, and their ROMI.
WITH r AS (
    SELECT date_trunc('month', created_time)::DATE AS month, sum(initial_amount_paid) AS revenue
    FROM clean_deals WHERE created_time IS NOT NULL GROUP BY 1
),
s AS (
    SELECT date_trunc('month', spend_date)::DATE AS month, sum(spend) AS spend
    FROM clean_spend WHERE spend_date IS NOT NULL GROUP BY 1
),
months AS (SELECT month FROM r UNION SELECT month FROM s),
cal AS (
    SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM months
    HAVING count(*) > 0
)
SELECT cal.month AS month_start, coalesce(r.revenue, 0)::DECIMAL(18,2) AS revenue,
       coalesce(s.spend, 0)::DECIMAL(18,2) AS spend,
       CASE WHEN coalesce(s.spend, 0) <> 0
            THEN 100 * (coalesce(r.revenue, 0) - s.spend)::DOUBLE / s.spend::DOUBLE END AS romi_pct
FROM cal LEFT JOIN r ON r.month = cal.month LEFT JOIN s ON s.month = cal.month
