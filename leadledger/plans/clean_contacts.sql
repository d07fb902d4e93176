-- uses: typed_contacts
-- Cleaned contacts: typed, null owner -> 'Unknown', one row per group of
-- contacts equal outside contact_id and row_seq (the smallest row_seq survives).
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY contact_owner_name, created_time, modified_time ORDER BY row_seq) AS rn
    FROM typed_contacts
)
SELECT row_seq, contact_id, contact_owner_name, created_time, modified_time
FROM ranked WHERE rn = 1
