-- uses: clean_deals, clean_calls, call_p99, trim_call_outliers, clean_spend
-- Mean, median, mode (smallest on a tie), range and sample stddev, rounded to 2 decimals.
WITH v AS (
    SELECT 'deals' AS table_name, 'initial_amount_paid' AS column_name, initial_amount_paid::DOUBLE AS x FROM clean_deals
    UNION ALL SELECT 'deals', 'offer_total_amount', offer_total_amount::DOUBLE FROM clean_deals
    UNION ALL SELECT 'calls', 'duration_seconds', duration_seconds::DOUBLE FROM trim_call_outliers
    UNION ALL SELECT 'spend', 'impressions', impressions::DOUBLE FROM clean_spend
    UNION ALL SELECT 'spend', 'clicks', clicks::DOUBLE FROM clean_spend
    UNION ALL SELECT 'spend', 'spend', spend::DOUBLE FROM clean_spend
),
names AS (
    SELECT * FROM (VALUES ('deals', 'initial_amount_paid'), ('deals', 'offer_total_amount'),
        ('calls', 'duration_seconds'), ('spend', 'impressions'), ('spend', 'clicks'), ('spend', 'spend'))
        AS t(table_name, column_name)
),
freq AS (
    SELECT table_name, column_name, x, count(*) AS f FROM v GROUP BY ALL
),
modes AS (
    SELECT table_name, column_name, min(x) AS mode FROM (
        SELECT *, max(f) OVER (PARTITION BY table_name, column_name) AS fmax FROM freq
    ) WHERE f = fmax GROUP BY ALL
),
s AS (
    SELECT table_name, column_name, avg(x) AS mean, quantile_cont(x, 0.5) AS median,
           max(x) - min(x) AS value_range, stddev_samp(x) AS stddev
    FROM v GROUP BY ALL
)
SELECT n.table_name, n.column_name,
       round_even(s.mean * 100, 0) / 100 AS mean,
       round_even(s.median * 100, 0) / 100 AS median,
       round_even(m.mode * 100, 0) / 100 AS mode,
       round_even(s.value_range * 100, 0) / 100 AS value_range,
       round_even(s.stddev * 100, 0) / 100 AS stddev
FROM names AS n
LEFT JOIN s USING (table_name, column_name)
LEFT JOIN modes AS m USING (table_name, column_name)
