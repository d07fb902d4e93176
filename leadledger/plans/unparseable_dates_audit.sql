-- Per raw date column: filled cells, cells no date form reads, cells read only as ISO,
-- and the parsed range.
WITH cells AS (
SELECT 'crm_calls' AS table_name, 'call_start_time' AS column_name, cell,
       coalesce(CASE WHEN regexp_matches(cell, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$') THEN try(make_timestamp(regexp_extract(cell, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 3)::BIGINT, regexp_extract(cell, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 2)::BIGINT, regexp_extract(cell, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 1)::BIGINT, coalesce(nullif(regexp_extract(cell, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 4), '')::BIGINT, 0), coalesce(nullif(regexp_extract(cell, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 5), '')::BIGINT, 0), coalesce(nullif(regexp_extract(cell, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 6), '')::DOUBLE, 0))) END, CASE WHEN regexp_matches(cell, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$') THEN try(make_timestamp(regexp_extract(cell, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$', 1)::BIGINT, regexp_extract(cell, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$', 2)::BIGINT, regexp_extract(cell, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$', 3)::BIGINT, coalesce(nullif(regexp_extract(cell, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$', 4), '')::BIGINT, 0), coalesce(nullif(regexp_extract(cell, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$', 5), '')::BIGINT, 0), coalesce(nullif(regexp_extract(cell, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$', 6), '')::DOUBLE, 0))) END) AS parsed,
       CASE WHEN regexp_matches(cell, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$') THEN try(make_timestamp(regexp_extract(cell, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 3)::BIGINT, regexp_extract(cell, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 2)::BIGINT, regexp_extract(cell, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 1)::BIGINT, coalesce(nullif(regexp_extract(cell, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 4), '')::BIGINT, 0), coalesce(nullif(regexp_extract(cell, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 5), '')::BIGINT, 0), coalesce(nullif(regexp_extract(cell, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 6), '')::DOUBLE, 0))) END IS NULL AND CASE WHEN regexp_matches(cell, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$') THEN try(make_timestamp(regexp_extract(cell, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$', 1)::BIGINT, regexp_extract(cell, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$', 2)::BIGINT, regexp_extract(cell, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$', 3)::BIGINT, coalesce(nullif(regexp_extract(cell, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$', 4), '')::BIGINT, 0), coalesce(nullif(regexp_extract(cell, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$', 5), '')::BIGINT, 0), coalesce(nullif(regexp_extract(cell, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$', 6), '')::DOUBLE, 0))) END IS NOT NULL AS iso_only
FROM (SELECT call_start_time AS cell FROM crm_calls)
UNION ALL
SELECT 'crm_contacts' AS table_name, 'created_time' AS column_name, cell,
       coalesce(CASE WHEN regexp_matches(cell, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$') THEN try(make_timestamp(regexp_extract(cell, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 3)::BIGINT, regexp_extract(cell, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 2)::BIGINT, regexp_extract(cell, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 1)::BIGINT, coalesce(nullif(regexp_extract(cell, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 4), '')::BIGINT, 0), coalesce(nullif(regexp_extract(cell, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 5), '')::BIGINT, 0), coalesce(nullif(regexp_extract(cell, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 6), '')::DOUBLE, 0))) END, CASE WHEN regexp_matches(cell, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$') THEN try(make_timestamp(regexp_extract(cell, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$', 1)::BIGINT, regexp_extract(cell, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$', 2)::BIGINT, regexp_extract(cell, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$', 3)::BIGINT, coalesce(nullif(regexp_extract(cell, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$', 4), '')::BIGINT, 0), coalesce(nullif(regexp_extract(cell, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$', 5), '')::BIGINT, 0), coalesce(nullif(regexp_extract(cell, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$', 6), '')::DOUBLE, 0))) END) AS parsed,
       CASE WHEN regexp_matches(cell, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$') THEN try(make_timestamp(regexp_extract(cell, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 3)::BIGINT, regexp_extract(cell, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 2)::BIGINT, regexp_extract(cell, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 1)::BIGINT, coalesce(nullif(regexp_extract(cell, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 4), '')::BIGINT, 0), coalesce(nullif(regexp_extract(cell, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 5), '')::BIGINT, 0), coalesce(nullif(regexp_extract(cell, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 6), '')::DOUBLE, 0))) END IS NULL AND CASE WHEN regexp_matches(cell, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$') THEN try(make_timestamp(regexp_extract(cell, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$', 1)::BIGINT, regexp_extract(cell, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$', 2)::BIGINT, regexp_extract(cell, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$', 3)::BIGINT, coalesce(nullif(regexp_extract(cell, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$', 4), '')::BIGINT, 0), coalesce(nullif(regexp_extract(cell, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$', 5), '')::BIGINT, 0), coalesce(nullif(regexp_extract(cell, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$', 6), '')::DOUBLE, 0))) END IS NOT NULL AS iso_only
FROM (SELECT created_time AS cell FROM crm_contacts)
UNION ALL
SELECT 'crm_contacts' AS table_name, 'modified_time' AS column_name, cell,
       coalesce(CASE WHEN regexp_matches(cell, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$') THEN try(make_timestamp(regexp_extract(cell, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 3)::BIGINT, regexp_extract(cell, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 2)::BIGINT, regexp_extract(cell, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 1)::BIGINT, coalesce(nullif(regexp_extract(cell, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 4), '')::BIGINT, 0), coalesce(nullif(regexp_extract(cell, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 5), '')::BIGINT, 0), coalesce(nullif(regexp_extract(cell, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 6), '')::DOUBLE, 0))) END, CASE WHEN regexp_matches(cell, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$') THEN try(make_timestamp(regexp_extract(cell, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$', 1)::BIGINT, regexp_extract(cell, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$', 2)::BIGINT, regexp_extract(cell, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$', 3)::BIGINT, coalesce(nullif(regexp_extract(cell, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$', 4), '')::BIGINT, 0), coalesce(nullif(regexp_extract(cell, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$', 5), '')::BIGINT, 0), coalesce(nullif(regexp_extract(cell, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$', 6), '')::DOUBLE, 0))) END) AS parsed,
       CASE WHEN regexp_matches(cell, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$') THEN try(make_timestamp(regexp_extract(cell, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 3)::BIGINT, regexp_extract(cell, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 2)::BIGINT, regexp_extract(cell, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 1)::BIGINT, coalesce(nullif(regexp_extract(cell, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 4), '')::BIGINT, 0), coalesce(nullif(regexp_extract(cell, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 5), '')::BIGINT, 0), coalesce(nullif(regexp_extract(cell, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 6), '')::DOUBLE, 0))) END IS NULL AND CASE WHEN regexp_matches(cell, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$') THEN try(make_timestamp(regexp_extract(cell, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$', 1)::BIGINT, regexp_extract(cell, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$', 2)::BIGINT, regexp_extract(cell, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$', 3)::BIGINT, coalesce(nullif(regexp_extract(cell, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$', 4), '')::BIGINT, 0), coalesce(nullif(regexp_extract(cell, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$', 5), '')::BIGINT, 0), coalesce(nullif(regexp_extract(cell, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$', 6), '')::DOUBLE, 0))) END IS NOT NULL AS iso_only
FROM (SELECT modified_time AS cell FROM crm_contacts)
UNION ALL
SELECT 'crm_deals' AS table_name, 'created_time' AS column_name, cell,
       coalesce(CASE WHEN regexp_matches(cell, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$') THEN try(make_timestamp(regexp_extract(cell, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 3)::BIGINT, regexp_extract(cell, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 2)::BIGINT, regexp_extract(cell, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 1)::BIGINT, coalesce(nullif(regexp_extract(cell, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 4), '')::BIGINT, 0), coalesce(nullif(regexp_extract(cell, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 5), '')::BIGINT, 0), coalesce(nullif(regexp_extract(cell, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 6), '')::DOUBLE, 0))) END, CASE WHEN regexp_matches(cell, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$') THEN try(make_timestamp(regexp_extract(cell, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$', 1)::BIGINT, regexp_extract(cell, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$', 2)::BIGINT, regexp_extract(cell, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$', 3)::BIGINT, coalesce(nullif(regexp_extract(cell, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$', 4), '')::BIGINT, 0), coalesce(nullif(regexp_extract(cell, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$', 5), '')::BIGINT, 0), coalesce(nullif(regexp_extract(cell, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$', 6), '')::DOUBLE, 0))) END) AS parsed,
       CASE WHEN regexp_matches(cell, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$') THEN try(make_timestamp(regexp_extract(cell, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 3)::BIGINT, regexp_extract(cell, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 2)::BIGINT, regexp_extract(cell, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 1)::BIGINT, coalesce(nullif(regexp_extract(cell, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 4), '')::BIGINT, 0), coalesce(nullif(regexp_extract(cell, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 5), '')::BIGINT, 0), coalesce(nullif(regexp_extract(cell, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 6), '')::DOUBLE, 0))) END IS NULL AND CASE WHEN regexp_matches(cell, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$') THEN try(make_timestamp(regexp_extract(cell, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$', 1)::BIGINT, regexp_extract(cell, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$', 2)::BIGINT, regexp_extract(cell, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$', 3)::BIGINT, coalesce(nullif(regexp_extract(cell, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$', 4), '')::BIGINT, 0), coalesce(nullif(regexp_extract(cell, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$', 5), '')::BIGINT, 0), coalesce(nullif(regexp_extract(cell, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$', 6), '')::DOUBLE, 0))) END IS NOT NULL AS iso_only
FROM (SELECT created_time AS cell FROM crm_deals)
UNION ALL
SELECT 'crm_deals' AS table_name, 'closing_date' AS column_name, cell,
       coalesce(CASE WHEN regexp_matches(cell, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$') THEN try(make_timestamp(regexp_extract(cell, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 3)::BIGINT, regexp_extract(cell, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 2)::BIGINT, regexp_extract(cell, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 1)::BIGINT, coalesce(nullif(regexp_extract(cell, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 4), '')::BIGINT, 0), coalesce(nullif(regexp_extract(cell, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 5), '')::BIGINT, 0), coalesce(nullif(regexp_extract(cell, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 6), '')::DOUBLE, 0))) END, CASE WHEN regexp_matches(cell, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$') THEN try(make_timestamp(regexp_extract(cell, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$', 1)::BIGINT, regexp_extract(cell, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$', 2)::BIGINT, regexp_extract(cell, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$', 3)::BIGINT, coalesce(nullif(regexp_extract(cell, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$', 4), '')::BIGINT, 0), coalesce(nullif(regexp_extract(cell, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$', 5), '')::BIGINT, 0), coalesce(nullif(regexp_extract(cell, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$', 6), '')::DOUBLE, 0))) END) AS parsed,
       CASE WHEN regexp_matches(cell, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$') THEN try(make_timestamp(regexp_extract(cell, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 3)::BIGINT, regexp_extract(cell, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 2)::BIGINT, regexp_extract(cell, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 1)::BIGINT, coalesce(nullif(regexp_extract(cell, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 4), '')::BIGINT, 0), coalesce(nullif(regexp_extract(cell, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 5), '')::BIGINT, 0), coalesce(nullif(regexp_extract(cell, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 6), '')::DOUBLE, 0))) END IS NULL AND CASE WHEN regexp_matches(cell, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$') THEN try(make_timestamp(regexp_extract(cell, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$', 1)::BIGINT, regexp_extract(cell, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$', 2)::BIGINT, regexp_extract(cell, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$', 3)::BIGINT, coalesce(nullif(regexp_extract(cell, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$', 4), '')::BIGINT, 0), coalesce(nullif(regexp_extract(cell, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$', 5), '')::BIGINT, 0), coalesce(nullif(regexp_extract(cell, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$', 6), '')::DOUBLE, 0))) END IS NOT NULL AS iso_only
FROM (SELECT closing_date AS cell FROM crm_deals)
UNION ALL
SELECT 'ad_spend' AS table_name, 'spend_date' AS column_name, cell,
       coalesce(CASE WHEN regexp_matches(cell, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$') THEN try(make_timestamp(regexp_extract(cell, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 3)::BIGINT, regexp_extract(cell, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 2)::BIGINT, regexp_extract(cell, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 1)::BIGINT, coalesce(nullif(regexp_extract(cell, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 4), '')::BIGINT, 0), coalesce(nullif(regexp_extract(cell, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 5), '')::BIGINT, 0), coalesce(nullif(regexp_extract(cell, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 6), '')::DOUBLE, 0))) END, CASE WHEN regexp_matches(cell, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$') THEN try(make_timestamp(regexp_extract(cell, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$', 1)::BIGINT, regexp_extract(cell, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$', 2)::BIGINT, regexp_extract(cell, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$', 3)::BIGINT, coalesce(nullif(regexp_extract(cell, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$', 4), '')::BIGINT, 0), coalesce(nullif(regexp_extract(cell, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$', 5), '')::BIGINT, 0), coalesce(nullif(regexp_extract(cell, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$', 6), '')::DOUBLE, 0))) END) AS parsed,
       CASE WHEN regexp_matches(cell, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$') THEN try(make_timestamp(regexp_extract(cell, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 3)::BIGINT, regexp_extract(cell, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 2)::BIGINT, regexp_extract(cell, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 1)::BIGINT, coalesce(nullif(regexp_extract(cell, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 4), '')::BIGINT, 0), coalesce(nullif(regexp_extract(cell, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 5), '')::BIGINT, 0), coalesce(nullif(regexp_extract(cell, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 6), '')::DOUBLE, 0))) END IS NULL AND CASE WHEN regexp_matches(cell, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$') THEN try(make_timestamp(regexp_extract(cell, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$', 1)::BIGINT, regexp_extract(cell, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$', 2)::BIGINT, regexp_extract(cell, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$', 3)::BIGINT, coalesce(nullif(regexp_extract(cell, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$', 4), '')::BIGINT, 0), coalesce(nullif(regexp_extract(cell, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$', 5), '')::BIGINT, 0), coalesce(nullif(regexp_extract(cell, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$', 6), '')::DOUBLE, 0))) END IS NOT NULL AS iso_only
FROM (SELECT spend_date AS cell FROM ad_spend)
)
SELECT table_name, column_name, count(cell)::BIGINT AS non_null_cells,
       (count(*) FILTER (WHERE cell IS NOT NULL AND parsed IS NULL))::BIGINT AS unparseable_cells,
       (count(*) FILTER (WHERE iso_only))::BIGINT AS iso_cells,
       min(parsed) AS min_time, max(parsed) AS max_time
FROM cells GROUP BY ALL
