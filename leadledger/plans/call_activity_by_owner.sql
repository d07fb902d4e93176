-- uses: clean_calls, call_p99
-- Per call owner: calls, attended calls, normal-length calls and talk time.
WITH g AS (
    SELECT call_owner_name AS owner, count(*) AS calls,
           count(*) FILTER (WHERE call_status = 'Attended') AS attended,
           count(*) FILTER (WHERE duration_seconds >= 90 AND duration_seconds <= p.p99) AS normal_calls,
           coalesce(sum(duration_seconds), 0) AS talk_seconds
    FROM clean_calls, call_p99 AS p GROUP BY 1
)
SELECT (row_number() OVER (ORDER BY calls DESC, owner ASC NULLS LAST))::INTEGER AS position, owner,
       calls::BIGINT AS calls, attended::BIGINT AS attended, normal_calls::BIGINT AS normal_calls,
       talk_seconds::BIGINT AS talk_seconds, 100 * attended::DOUBLE / calls AS attended_pct
FROM g
