-- uses: typed_deals
-- Cleaned deals: typed, deals closed before creation dropped, one row per group
-- of deals equal outside deal_id and row_seq (the smallest row_seq survives).
WITH valid AS (
    SELECT * FROM typed_deals WHERE closing_date IS NULL OR coalesce(created_time <= closing_date, false)
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY contact_name, deal_owner_name, created_by, created_time, closing_date, stage, quality, lost_reason, source, campaign, content, term, page, product, education_type, payment_type, city, level_of_deutsch, course_duration, months_of_study, initial_amount_paid, offer_total_amount, sla
        ORDER BY row_seq) AS rn
    FROM valid
)
SELECT row_seq, deal_id, contact_name, deal_owner_name, created_by, created_time, closing_date, stage, quality, lost_reason, source, campaign, content, term, page, product, education_type, payment_type, city, level_of_deutsch, course_duration, months_of_study, initial_amount_paid, offer_total_amount, sla
FROM ranked WHERE rn = 1
