-- uses: clean_deals
-- Deals created per calendar month (labelled by month end), empty months as 0.
WITH m AS (SELECT date_trunc('month', created_time)::DATE AS month FROM clean_deals WHERE created_time IS NOT NULL),
cal AS (
    SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM m
    HAVING count(*) > 0
)
SELECT last_day(cal.month) AS month_end, count(m.month)::BIGINT AS deals
FROM cal LEFT JOIN m ON m.month = cal.month GROUP BY cal.month
