-- uses: clean_deals
-- Share of deals answered within an hour, per month of creation and deal owner.
WITH b AS (
    SELECT date_trunc('month', created_time)::DATE AS month_start, deal_owner_name AS owner,
           CASE WHEN regexp_full_match(sla, '\d+:[0-5]\d:[0-5]\d')
                THEN split_part(sla, ':', 1)::BIGINT * 3600 + split_part(sla, ':', 2)::BIGINT * 60
                     + split_part(sla, ':', 3)::BIGINT END AS secs
    FROM clean_deals
)
SELECT month_start, owner, count(*) AS deals, count(*) FILTER (WHERE secs <= 3600) AS within_60,
       count(*) FILTER (WHERE secs > 3600) AS over_60, count(*) FILTER (WHERE secs IS NULL) AS unknown,
       100.0::DOUBLE * count(*) FILTER (WHERE secs <= 3600) / count(*) AS within_pct
FROM b GROUP BY month_start, owner
