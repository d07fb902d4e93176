-- Raw calls typed as the call cleaner types them, before dedup.
    SELECT
        row_seq,
        call_id,
        contact_id,
        call_owner_name,
        CASE WHEN regexp_matches(call_start_time, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$') THEN try(make_timestamp(regexp_extract(call_start_time, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 3)::BIGINT, regexp_extract(call_start_time, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 2)::BIGINT, regexp_extract(call_start_time, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 1)::BIGINT, coalesce(nullif(regexp_extract(call_start_time, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 4), '')::BIGINT, 0), coalesce(nullif(regexp_extract(call_start_time, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 5), '')::BIGINT, 0), coalesce(nullif(regexp_extract(call_start_time, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 6), '')::DOUBLE, 0)))
         WHEN regexp_matches(call_start_time, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$') THEN try(make_timestamp(regexp_extract(call_start_time, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$', 1)::BIGINT, regexp_extract(call_start_time, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$', 2)::BIGINT, regexp_extract(call_start_time, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$', 3)::BIGINT, coalesce(nullif(regexp_extract(call_start_time, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$', 4), '')::BIGINT, 0), coalesce(nullif(regexp_extract(call_start_time, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$', 5), '')::BIGINT, 0), coalesce(nullif(regexp_extract(call_start_time, '^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$', 6), '')::DOUBLE, 0))) END AS call_start_time,
        coalesce(trunc(try_cast(call_duration_seconds AS DECIMAL(38,6)))::BIGINT, 0) AS duration_seconds,
        coalesce(call_status, 'Not Answered') AS call_status,
        coalesce(call_type, 'Unknown') AS call_type,
        outgoing_call_status,
        CASE WHEN scheduled_in_crm IN ('ЛОЖЬ', 'False') THEN 0
             WHEN scheduled_in_crm IN ('ИСТИНА', 'True') THEN 1
             ELSE CASE WHEN regexp_matches(scheduled_in_crm, '^[+-]?[0-9]+$') THEN try_cast(scheduled_in_crm AS INTEGER) END END AS scheduled_in_crm,
        dialled_number,
        tag
    FROM crm_calls
