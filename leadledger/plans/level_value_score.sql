-- uses: enriched_deals
-- Per German level: deals, paid, conversion, lead share and value score; undefined, then total last.
WITH g AS (
    SELECT level_clean AS level, count(deal_id) AS deals, count(*) FILTER (WHERE is_paid) AS paid
    FROM enriched_deals GROUP BY 1
),
n AS (SELECT count(deal_id) AS all_deals, count(*) FILTER (WHERE is_paid) AS all_paid FROM enriched_deals),
detail AS (
    SELECT 'detail' AS row_kind, level, deals::BIGINT AS deals, paid::BIGINT AS paid,
           round_even(CASE WHEN deals <> 0 THEN 100 * paid::DOUBLE / deals END * 100, 0) / 100 AS conversion_pct,
           round_even(CASE WHEN n.all_deals <> 0 THEN 100 * deals::DOUBLE / n.all_deals END * 100, 0) / 100
               AS lead_share_pct
    FROM g, n
),
scored AS (
    SELECT *, round_even(lead_share_pct * conversion_pct / 10 * 100, 0) / 100 AS value_score FROM detail
)
SELECT (row_number() OVER (ORDER BY CASE WHEN level = 'Undefined' THEN 1 ELSE 0 END,
        value_score DESC NULLS LAST, level ASC NULLS LAST))::INTEGER AS position,
       row_kind, level, deals, paid, conversion_pct, lead_share_pct, value_score
FROM scored
UNION ALL
SELECT ((SELECT count(*) FROM scored) + 1)::INTEGER, 'total', NULL, all_deals::BIGINT, all_paid::BIGINT,
       CASE WHEN all_deals <> 0 THEN 100 * all_paid::DOUBLE / all_deals ELSE 0.0 END, 100.0, NULL::DOUBLE
FROM n
