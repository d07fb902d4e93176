-- uses: clean_calls, call_p99
-- All, short, long and normal calls with bounds, counts, shares and the normal mean.
WITH a AS (
    SELECT count(*) AS n,
           count(*) FILTER (WHERE duration_seconds < 90) AS short,
           count(*) FILTER (WHERE duration_seconds > p.p99) AS long,
           count(*) FILTER (WHERE duration_seconds >= 90 AND duration_seconds <= p.p99) AS normal,
           avg(duration_seconds::DOUBLE) FILTER (WHERE duration_seconds >= 90 AND duration_seconds <= p.p99) AS m,
           any_value(p.p99) AS p99
    FROM clean_calls, call_p99 AS p
)
SELECT 'all' AS segment, NULL::DOUBLE AS lower_bound, NULL::DOUBLE AS upper_bound, n::BIGINT AS calls,
       CASE WHEN n > 0 THEN 100.0 END::DOUBLE AS share_pct, NULL::DOUBLE AS mean_duration FROM a
UNION ALL
SELECT 'short', NULL, 90.0, short, round_even(CASE WHEN n > 0 THEN 100 * short::DOUBLE / n END * 10, 0) / 10, NULL FROM a
UNION ALL
SELECT 'long', (SELECT p99 FROM call_p99), NULL, long, round_even(CASE WHEN n > 0 THEN 100 * long::DOUBLE / n END * 10, 0) / 10, NULL FROM a
UNION ALL
SELECT 'normal', 90.0, (SELECT p99 FROM call_p99), normal,
       round_even(CASE WHEN n > 0 THEN 100 * normal::DOUBLE / n END * 10, 0) / 10, round_even(m * 10, 0) / 10 FROM a
