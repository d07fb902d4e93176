-- Per raw money text: rows, what cleaning makes of it (0 unless it reads as a decimal),
-- and the lenient reading (digits, '.' and ',' kept; ',' as '.').
WITH t AS (
    SELECT 'initial_amount_paid' AS column_name, initial_amount_paid AS raw_text FROM crm_deals
    UNION ALL SELECT 'offer_total_amount', offer_total_amount FROM crm_deals
    UNION ALL SELECT 'spend', spend FROM ad_spend
),
g AS (SELECT column_name, raw_text, count(*)::BIGINT AS rows FROM t GROUP BY ALL),
k AS (SELECT *, replace(regexp_replace(raw_text, '[^0-9.,]', '', 'g'), ',', '.') AS kept FROM g)
SELECT column_name, raw_text, rows,
       coalesce(try_cast(raw_text AS DECIMAL(18,2)), 0::DECIMAL(18,2)) AS coerced_amount,
       CASE WHEN kept <> '' THEN try_cast(kept AS DECIMAL(18,2)) END AS parsed_amount
FROM k
