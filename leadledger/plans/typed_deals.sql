-- Raw deals typed as the deal cleaner types them, before any filter or dedup.
    SELECT
        row_seq,
        deal_id,
        contact_name,
        deal_owner_name,
        created_by,
        CASE WHEN regexp_matches(created_time, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$') THEN try(make_timestamp(regexp_extract(created_time, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 3)::BIGINT, regexp_extract(created_time, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 2)::BIGINT, regexp_extract(created_time, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 1)::BIGINT, coalesce(nullif(regexp_extract(created_time, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 4), '')::BIGINT, 0), coalesce(nullif(regexp_extract(created_time, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 5), '')::BIGINT, 0), coalesce(nullif(regexp_extract(created_time, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 6), '')::DOUBLE, 0)))
         WHEN regexp_matches(created_time, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$') THEN try(make_timestamp(regexp_extract(created_time, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$', 1)::BIGINT, regexp_extract(created_time, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$', 2)::BIGINT, regexp_extract(created_time, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$', 3)::BIGINT, coalesce(nullif(regexp_extract(created_time, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$', 4), '')::BIGINT, 0), coalesce(nullif(regexp_extract(created_time, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$', 5), '')::BIGINT, 0), coalesce(nullif(regexp_extract(created_time, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$', 6), '')::DOUBLE, 0))) END AS created_time,
        CASE WHEN regexp_matches(closing_date, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$') THEN try(make_timestamp(regexp_extract(closing_date, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 3)::BIGINT, regexp_extract(closing_date, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 2)::BIGINT, regexp_extract(closing_date, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 1)::BIGINT, coalesce(nullif(regexp_extract(closing_date, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 4), '')::BIGINT, 0), coalesce(nullif(regexp_extract(closing_date, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 5), '')::BIGINT, 0), coalesce(nullif(regexp_extract(closing_date, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 6), '')::DOUBLE, 0)))
         WHEN regexp_matches(closing_date, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$') THEN try(make_timestamp(regexp_extract(closing_date, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$', 1)::BIGINT, regexp_extract(closing_date, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$', 2)::BIGINT, regexp_extract(closing_date, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$', 3)::BIGINT, coalesce(nullif(regexp_extract(closing_date, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$', 4), '')::BIGINT, 0), coalesce(nullif(regexp_extract(closing_date, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$', 5), '')::BIGINT, 0), coalesce(nullif(regexp_extract(closing_date, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$', 6), '')::DOUBLE, 0))) END AS closing_date,
        coalesce(stage, 'Unknown') AS stage,
        quality,
        lost_reason,
        source,
        campaign,
        content,
        term,
        page,
        coalesce(product, 'Not Specified') AS product,
        education_type,
        payment_type,
        coalesce(city, 'Unknown') AS city,
        level_of_deutsch,
        CASE WHEN regexp_matches(course_duration, '^[+-]?[0-9]+$') THEN try_cast(course_duration AS INTEGER) END AS course_duration,
        CASE WHEN regexp_matches(months_of_study, '^[+-]?[0-9]+$') THEN try_cast(months_of_study AS INTEGER) END AS months_of_study,
        coalesce(try_cast(initial_amount_paid AS DECIMAL(18,2)), 0::DECIMAL(18,2)) AS initial_amount_paid,
        coalesce(try_cast(offer_total_amount AS DECIMAL(18,2)), 0::DECIMAL(18,2)) AS offer_total_amount,
        sla
    FROM crm_deals
