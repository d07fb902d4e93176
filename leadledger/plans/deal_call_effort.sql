-- uses: clean_calls, enriched_deals
-- Outbound calls to each deal's contact from its creation to the end of its closing day.
SELECT d.row_seq, d.deal_id, d.is_paid, count(c.row_seq) AS calls,
       count(*) FILTER (WHERE c.call_status = 'Attended') AS attended_calls,
       coalesce(sum(c.duration_seconds), 0)::BIGINT AS talk_seconds,
       min(c.call_start_time) AS first_call_time,
       (epoch(min(c.call_start_time)) - epoch(any_value(d.created_time))) / 60.0 AS minutes_to_first_call
FROM enriched_deals AS d
LEFT JOIN clean_calls AS c ON c.contact_id = d.contact_name AND c.call_type = 'Outbound'
    AND c.call_start_time >= d.created_time
    AND (d.closing_date IS NULL OR c.call_start_time::DATE <= d.closing_date::DATE)
GROUP BY d.row_seq, d.deal_id, d.is_paid
