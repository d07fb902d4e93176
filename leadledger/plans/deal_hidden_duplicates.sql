-- uses: typed_deals
-- Groups of typed, chronology-valid deals equal outside deal_id and row_seq, with the survivor.
WITH valid AS (
    SELECT * FROM typed_deals WHERE closing_date IS NULL OR coalesce(created_time <= closing_date, false)
),
g AS (
    SELECT min(row_seq) AS survivor_row_seq, arg_min(deal_id, row_seq) AS survivor_deal_id,
           count(*) AS group_rows, count(DISTINCT deal_id) AS distinct_deal_ids
    FROM valid
    GROUP BY contact_name, deal_owner_name, created_by, created_time, closing_date, stage, quality,
             lost_reason, source, campaign, content, term, page, product, education_type, payment_type,
             city, level_of_deutsch, course_duration, months_of_study, initial_amount_paid,
             offer_total_amount, sla
)
SELECT survivor_row_seq, survivor_deal_id, group_rows::BIGINT AS group_rows,
       distinct_deal_ids::BIGINT AS distinct_deal_ids, (group_rows - 1)::BIGINT AS removed_rows
FROM g WHERE group_rows >= 2
