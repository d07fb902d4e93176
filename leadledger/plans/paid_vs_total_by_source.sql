-- uses: typed_deals, clean_deals, enriched_deals
-- All deals against paid deals for the ten largest known sources.
WITH g AS (
    SELECT source, count(deal_id)::BIGINT AS deals, (count(*) FILTER (WHERE is_paid))::BIGINT AS paid
    FROM enriched_deals WHERE source IS NOT NULL GROUP BY 1
)
SELECT (row_number() OVER (ORDER BY deals DESC, source ASC NULLS LAST))::INTEGER AS position, source, deals, paid
FROM g ORDER BY position LIMIT 10
