-- uses: clean_calls, call_p99
-- Normal calls: at least 90 seconds and at most the 99th percentile.
SELECT c.* FROM clean_calls AS c, call_p99 AS p
WHERE c.duration_seconds >= 90 AND c.duration_seconds <= p.p99
