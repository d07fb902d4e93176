-- uses: clean_deals
-- Per creation month: closed deals and the mean and median days from creation to closing.
SELECT date_trunc('month', created_time)::DATE AS month_start, count(*)::BIGINT AS closed_deals,
       avg(epoch(closing_date) - epoch(created_time)) / 86400.0 AS mean_days,
       quantile_cont((epoch(closing_date) - epoch(created_time)) / 86400.0, 0.5) AS median_days
FROM clean_deals WHERE created_time IS NOT NULL AND closing_date IS NOT NULL
GROUP BY 1
