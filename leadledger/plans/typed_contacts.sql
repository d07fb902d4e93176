-- Raw contacts typed as the contact cleaner types them, before dedup.
    SELECT
        row_seq,
        contact_id,
        coalesce(contact_owner_name, 'Unknown') AS contact_owner_name,
        CASE WHEN regexp_matches(created_time, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$') THEN try(make_timestamp(regexp_extract(created_time, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 3)::BIGINT, regexp_extract(created_time, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 2)::BIGINT, regexp_extract(created_time, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 1)::BIGINT, coalesce(nullif(regexp_extract(created_time, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 4), '')::BIGINT, 0), coalesce(nullif(regexp_extract(created_time, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 5), '')::BIGINT, 0), coalesce(nullif(regexp_extract(created_time, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 6), '')::DOUBLE, 0)))
         WHEN regexp_matches(created_time, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$') THEN try(make_timestamp(regexp_extract(created_time, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$', 1)::BIGINT, regexp_extract(created_time, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$', 2)::BIGINT, regexp_extract(created_time, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$', 3)::BIGINT, coalesce(nullif(regexp_extract(created_time, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$', 4), '')::BIGINT, 0), coalesce(nullif(regexp_extract(created_time, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$', 5), '')::BIGINT, 0), coalesce(nullif(regexp_extract(created_time, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$', 6), '')::DOUBLE, 0))) END AS created_time,
        CASE WHEN regexp_matches(modified_time, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$') THEN try(make_timestamp(regexp_extract(modified_time, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 3)::BIGINT, regexp_extract(modified_time, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 2)::BIGINT, regexp_extract(modified_time, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 1)::BIGINT, coalesce(nullif(regexp_extract(modified_time, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 4), '')::BIGINT, 0), coalesce(nullif(regexp_extract(modified_time, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 5), '')::BIGINT, 0), coalesce(nullif(regexp_extract(modified_time, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 6), '')::DOUBLE, 0)))
         WHEN regexp_matches(modified_time, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$') THEN try(make_timestamp(regexp_extract(modified_time, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$', 1)::BIGINT, regexp_extract(modified_time, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$', 2)::BIGINT, regexp_extract(modified_time, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$', 3)::BIGINT, coalesce(nullif(regexp_extract(modified_time, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$', 4), '')::BIGINT, 0), coalesce(nullif(regexp_extract(modified_time, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$', 5), '')::BIGINT, 0), coalesce(nullif(regexp_extract(modified_time, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$', 6), '')::DOUBLE, 0))) END AS modified_time
    FROM crm_contacts
