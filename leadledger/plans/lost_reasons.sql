-- uses: clean_deals, lost_deals
-- Count and share of each lost reason among lost deals, most frequent first.
WITH g AS (SELECT lost_reason, count(*) AS deals FROM lost_deals GROUP BY 1),
n AS (SELECT count(*) AS n FROM lost_deals)
SELECT (row_number() OVER (ORDER BY deals DESC, lost_reason ASC NULLS LAST))::INTEGER AS position,
       lost_reason, deals::BIGINT AS deals,
       round_even(100 * deals::DOUBLE / n.n * 100, 0) / 100 AS share_pct
FROM g, n
