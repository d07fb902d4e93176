-- uses: typed_calls
-- Cleaned calls: one row per group of typed calls equal outside call_id,
-- contact_id and row_seq (the smallest row_seq survives).
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY call_owner_name, call_start_time, duration_seconds, call_status, call_type,
                     outgoing_call_status, scheduled_in_crm, dialled_number, tag
        ORDER BY row_seq) AS rn
    FROM typed_calls
)
SELECT row_seq, call_id, contact_id, call_owner_name, call_start_time, duration_seconds,
       call_status, call_type, outgoing_call_status, scheduled_in_crm, dialled_number, tag
FROM ranked WHERE rn = 1
