-- uses: clean_contacts, enriched_deals
-- Contacts -> deals -> paid deals: three independent counts and step rates.
WITH v AS (
    SELECT (SELECT count(*) FROM clean_contacts) AS v1,
           (SELECT count(DISTINCT deal_id) FROM enriched_deals) AS v2,
           (SELECT count(DISTINCT deal_id) FROM enriched_deals WHERE is_paid) AS v3
)
SELECT 1 AS step, 'contacts' AS step_name, v1::BIGINT AS volume, 100.0::DOUBLE AS pct_of_first,
       100.0::DOUBLE AS pct_of_previous FROM v
UNION ALL
SELECT 2, 'deals', v2, CASE WHEN v1 <> 0 THEN 100 * v2::DOUBLE / v1 END,
       CASE WHEN v1 <> 0 THEN 100 * v2::DOUBLE / v1 END FROM v
UNION ALL
SELECT 3, 'paid', v3, CASE WHEN v1 <> 0 THEN 100 * v3::DOUBLE / v1 END,
       CASE WHEN v2 <> 0 THEN 100 * v3::DOUBLE / v2 ELSE 0.0 END FROM v
