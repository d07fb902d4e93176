-- uses: clean_contacts, typed_calls, clean_calls, clean_deals, enriched_deals
-- Each cleaned contact with its calls, talk time, deals and payments; the rest in one more row.
WITH firsts AS (
    SELECT c.contact_id, k.row_seq AS survivor
    FROM (SELECT contact_id, min(row_seq) AS row_seq FROM crm_contacts GROUP BY contact_id) AS c
    JOIN typed_contacts AS t ON t.row_seq = c.row_seq
    JOIN clean_contacts AS k ON k.contact_owner_name IS NOT DISTINCT FROM t.contact_owner_name
        AND k.created_time IS NOT DISTINCT FROM t.created_time
        AND k.modified_time IS NOT DISTINCT FROM t.modified_time
    WHERE c.contact_id IS NOT NULL
),
of_calls AS (
    SELECT f.survivor, count(*) AS calls, count(*) FILTER (WHERE call_status = 'Attended') AS attended_calls,
           sum(duration_seconds)::BIGINT AS talk_seconds, min(call_start_time) AS first_call_time
    FROM clean_calls AS c LEFT JOIN firsts AS f ON c.contact_id = f.contact_id GROUP BY 1
),
of_deals AS (
    SELECT f.survivor, count(*) AS deals, count(*) FILTER (WHERE is_paid) AS paid_deals,
           sum(initial_amount_paid) AS revenue
    FROM enriched_deals AS d LEFT JOIN firsts AS f ON d.contact_name = f.contact_id GROUP BY 1
),
contacts AS (
    SELECT row_seq, contact_id, contact_owner_name, created_time FROM clean_contacts
    UNION ALL
    SELECT NULL, NULL, NULL, NULL
    WHERE EXISTS (SELECT 1 FROM of_calls WHERE survivor IS NULL)
       OR EXISTS (SELECT 1 FROM of_deals WHERE survivor IS NULL)
)
SELECT k.*, coalesce(calls, 0) AS calls, coalesce(attended_calls, 0) AS attended_calls,
       coalesce(talk_seconds, 0) AS talk_seconds, first_call_time, coalesce(deals, 0) AS deals,
       coalesce(paid_deals, 0) AS paid_deals, coalesce(revenue, 0)::DECIMAL(18,2) AS revenue
FROM contacts AS k
LEFT JOIN of_calls AS c ON c.survivor IS NOT DISTINCT FROM k.row_seq
LEFT JOIN of_deals AS d ON d.survivor IS NOT DISTINCT FROM k.row_seq
