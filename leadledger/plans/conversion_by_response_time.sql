-- uses: typed_deals, clean_deals, enriched_deals
-- Deals answered within an hour, later, or with unknown response time (sla as H:MM:SS).
WITH b AS (
    SELECT *,
           CASE WHEN NOT coalesce(regexp_matches(sla, '^(\d+):([0-5]\d):([0-5]\d)$'), false) THEN 'unknown'
                WHEN regexp_extract(sla, '^(\d+):', 1)::BIGINT * 3600
                     + regexp_extract(sla, '^\d+:(\d\d):', 1)::BIGINT * 60
                     + regexp_extract(sla, ':(\d\d)$', 1)::BIGINT <= 3600 THEN 'within_60'
                ELSE 'over_60' END AS bucket
    FROM enriched_deals
),
names AS (SELECT * FROM (VALUES ('within_60'), ('over_60'), ('unknown')) AS t(bucket))
SELECT n.bucket, count(b.deal_id)::BIGINT AS deals, (count(*) FILTER (WHERE b.is_paid))::BIGINT AS paid,
       coalesce(sum(b.initial_amount_paid), 0)::DECIMAL(18,2) AS revenue,
       CASE WHEN count(b.deal_id) <> 0
            THEN (count(*) FILTER (WHERE b.is_paid))::DOUBLE / count(b.deal_id) * 100 END AS conversion_pct
FROM names AS n LEFT JOIN b ON b.bucket = n.bucket GROUP BY n.bucket
