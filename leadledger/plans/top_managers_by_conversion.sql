-- uses: typed_deals, clean_deals, enriched_deals
-- The ten deal owners with the highest conversion, against the mean of all owners' conversions.
WITH g AS (
    SELECT deal_owner_name AS owner, count(deal_id)::BIGINT AS deals, (count(*) FILTER (WHERE is_paid))::BIGINT AS paid
    FROM enriched_deals WHERE deal_owner_name IS NOT NULL GROUP BY 1
),
c AS (
    SELECT *, round_even(CASE WHEN deals <> 0 THEN 100 * paid::DOUBLE / deals END * 100, 0) / 100 AS conversion_pct
    FROM g
)
SELECT (row_number() OVER (ORDER BY conversion_pct DESC NULLS LAST, owner ASC NULLS LAST))::INTEGER AS position,
       owner, deals, paid, conversion_pct, (SELECT avg(conversion_pct) FROM c) AS benchmark_pct
FROM c ORDER BY position LIMIT 10
