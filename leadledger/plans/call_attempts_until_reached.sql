-- uses: clean_calls
-- Outbound calls per contact, numbered, up to the first attended one.
WITH numbered AS (
    SELECT contact_id, call_status = 'Attended' AS attended,
           row_number() OVER (PARTITION BY contact_id ORDER BY call_start_time, row_seq) AS attempt
    FROM clean_calls WHERE call_type = 'Outbound' AND contact_id IS NOT NULL AND call_start_time IS NOT NULL
),
ends AS (
    SELECT contact_id, coalesce(min(attempt) FILTER (WHERE attended), max(attempt)) AS last, bool_or(attended) AS reached
    FROM numbered GROUP BY contact_id
),
lines AS (SELECT unnest(range(1, (SELECT max(last) FROM ends) + 1)) AS attempt),
counted AS (
    SELECT attempt, count(*) AS contacts, count(*) FILTER (WHERE last = attempt AND reached) AS reached,
           count(*) FILTER (WHERE last = attempt AND NOT reached) AS given_up
    FROM lines JOIN ends ON last >= attempt GROUP BY attempt
)
SELECT attempt::INTEGER AS attempt, contacts, reached, given_up, 100.0::DOUBLE * reached / contacts AS reach_pct,
       100.0::DOUBLE * sum(reached) OVER (ORDER BY attempt) / (SELECT count(*) FROM ends) AS reached_so_far_pct
FROM counted
