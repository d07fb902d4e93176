-- uses: clean_spend
-- Spend lines, impressions, clicks and spend per source, largest spend first.
SELECT (row_number() OVER (ORDER BY sum(spend) DESC, source ASC NULLS LAST))::INTEGER AS position,
       source, count(*)::BIGINT AS lines, coalesce(sum(impressions), 0)::BIGINT AS impressions,
       coalesce(sum(clicks), 0)::BIGINT AS clicks, coalesce(sum(spend), 0)::DECIMAL(18,2) AS spend
FROM clean_spend GROUP BY source
