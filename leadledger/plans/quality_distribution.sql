-- uses: typed_deals, clean_deals
-- Deals and share per known lead quality grade.
WITH g AS (SELECT quality, count(*) AS deals FROM clean_deals WHERE quality IS NOT NULL GROUP BY 1)
SELECT (row_number() OVER (ORDER BY deals DESC, quality))::INTEGER AS position, quality, deals::BIGINT AS deals,
       deals::DOUBLE / (SELECT sum(deals) FROM g) * 100 AS share_pct
FROM g
