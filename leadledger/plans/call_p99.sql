-- uses: clean_calls
-- The 0.99 quantile of call durations, linear interpolation between ranks.
SELECT quantile_cont(duration_seconds, 0.99) AS p99 FROM clean_calls
