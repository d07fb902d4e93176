-- uses: enriched_deals
-- Other deals of the same owner that were open when the deal was created.
SELECT d.row_seq, d.deal_id, d.deal_owner_name, d.created_time, d.is_paid,
       CASE WHEN d.deal_owner_name IS NOT NULL AND d.created_time IS NOT NULL THEN count(o.row_seq) END AS open_deals
FROM enriched_deals AS d
LEFT JOIN enriched_deals AS o ON o.deal_owner_name = d.deal_owner_name AND o.created_time < d.created_time
    AND (o.closing_date IS NULL OR o.closing_date::DATE >= d.created_time::DATE)
GROUP BY d.row_seq, d.deal_id, d.deal_owner_name, d.created_time, d.is_paid
