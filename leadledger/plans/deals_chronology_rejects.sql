-- uses: typed_deals
-- Raw deals dropped for closing before creation (or with no creation time), with the reason.
SELECT row_seq, deal_id, created_time, closing_date,
       CASE WHEN created_time IS NULL THEN 'missing_created_time' ELSE 'closed_before_created' END AS reason
FROM typed_deals
WHERE closing_date IS NOT NULL AND NOT coalesce(created_time <= closing_date, false)
