-- Cleaned ad spend: typed lines, null labels -> 'Unknown', exact repeats collapsed.
SELECT DISTINCT
    CASE WHEN regexp_matches(spend_date, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$') THEN try(make_timestamp(regexp_extract(spend_date, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 3)::BIGINT, regexp_extract(spend_date, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 2)::BIGINT, regexp_extract(spend_date, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 1)::BIGINT, coalesce(nullif(regexp_extract(spend_date, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 4), '')::BIGINT, 0), coalesce(nullif(regexp_extract(spend_date, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 5), '')::BIGINT, 0), coalesce(nullif(regexp_extract(spend_date, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 6), '')::DOUBLE, 0)))
         WHEN regexp_matches(spend_date, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$') THEN try(make_timestamp(regexp_extract(spend_date, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$', 1)::BIGINT, regexp_extract(spend_date, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$', 2)::BIGINT, regexp_extract(spend_date, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$', 3)::BIGINT, coalesce(nullif(regexp_extract(spend_date, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$', 4), '')::BIGINT, 0), coalesce(nullif(regexp_extract(spend_date, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$', 5), '')::BIGINT, 0), coalesce(nullif(regexp_extract(spend_date, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$', 6), '')::DOUBLE, 0))) END AS spend_date,
    coalesce(source, 'Unknown') AS source,
    coalesce(campaign, 'Unknown') AS campaign,
    coalesce(trunc(try_cast(impressions AS DECIMAL(38,6)))::BIGINT, 0) AS impressions,
    coalesce(trunc(try_cast(clicks AS DECIMAL(38,6)))::BIGINT, 0) AS clicks,
    coalesce(try_cast(spend AS DECIMAL(18,2)), 0::DECIMAL(18,2)) AS spend
FROM ad_spend
