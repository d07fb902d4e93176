-- uses: typed_calls
-- Groups of typed calls equal outside call_id, contact_id and row_seq, with the survivor.
WITH g AS (
    SELECT min(row_seq) AS survivor_row_seq, arg_min(call_id, row_seq) AS survivor_call_id,
           count(*) AS group_rows, count(DISTINCT contact_id) AS distinct_contacts
    FROM typed_calls
    GROUP BY call_owner_name, call_start_time, duration_seconds, call_status, call_type,
             outgoing_call_status, scheduled_in_crm, dialled_number, tag
)
SELECT survivor_row_seq, survivor_call_id, group_rows::BIGINT AS group_rows,
       distinct_contacts::BIGINT AS distinct_contacts, (group_rows - 1)::BIGINT AS removed_rows
FROM g WHERE group_rows >= 2
