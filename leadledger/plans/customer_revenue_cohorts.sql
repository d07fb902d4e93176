-- uses: enriched_deals
-- Per month of a customer's first deal and months since: activity, payers and revenue so far.
WITH d AS (
    SELECT contact_name, date_trunc('month', created_time)::DATE AS month, is_paid, initial_amount_paid,
           date_trunc('month', min(created_time) OVER (PARTITION BY contact_name))::DATE AS cohort_month
    FROM enriched_deals WHERE contact_name IS NOT NULL AND created_time IS NOT NULL
),
m AS (
    SELECT cohort_month, month, count(DISTINCT contact_name) AS active_customers, sum(initial_amount_paid) AS revenue
    FROM d GROUP BY ALL
)
SELECT m.cohort_month, date_diff('month', m.cohort_month, m.month)::INTEGER AS month_number,
       (SELECT count(DISTINCT contact_name) FROM d WHERE d.cohort_month = m.cohort_month) AS customers,
       m.active_customers,
       (SELECT count(DISTINCT contact_name) FROM d
        WHERE d.cohort_month = m.cohort_month AND d.is_paid AND d.month <= m.month) AS paying_customers,
       m.revenue::DECIMAL(18,2) AS revenue,
       sum(m.revenue) OVER (PARTITION BY m.cohort_month ORDER BY m.month)::DOUBLE
           / (SELECT count(DISTINCT contact_name) FROM d WHERE d.cohort_month = m.cohort_month) AS revenue_per_customer
FROM m
