-- uses: enriched_deals
-- Deals, paid deals and conversion per course_duration (2 decimals, half to even).
WITH g AS (
    SELECT course_duration AS course_duration, count(deal_id)::BIGINT AS deals, (count(*) FILTER (WHERE is_paid))::BIGINT AS paid,
           coalesce(sum(initial_amount_paid), 0)::DECIMAL(18,2) AS revenue
    FROM enriched_deals GROUP BY 1
)
SELECT (row_number() OVER (ORDER BY course_duration ASC NULLS LAST))::INTEGER AS position, course_duration, deals, paid,
       round_even(CASE WHEN deals <> 0 THEN 100 * paid::DOUBLE / deals END * 100, 0) / 100 AS conversion_pct
FROM g
