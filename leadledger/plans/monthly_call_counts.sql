-- uses: typed_calls, clean_calls
-- Calls and attended calls per calendar month (labelled by month end), empty months as 0.
WITH m AS (
    SELECT date_trunc('month', call_start_time)::DATE AS month, call_status
    FROM clean_calls WHERE call_start_time IS NOT NULL
),
cal AS (
    SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM m
    HAVING count(*) > 0
)
SELECT last_day(cal.month) AS month_end, count(m.month)::BIGINT AS calls,
       (count(*) FILTER (WHERE m.call_status = 'Attended'))::BIGINT AS attended
FROM cal LEFT JOIN m ON m.month = cal.month GROUP BY cal.month
