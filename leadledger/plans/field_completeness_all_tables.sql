-- uses: typed_calls, clean_calls, clean_contacts, typed_deals, clean_deals, clean_spend
-- Per column of the four cleaned tables: filled, missing, fill rate; numbered per table.
WITH c AS (
    SELECT 'calls' AS table_name, 'call_id' AS column_name, count(call_id) AS filled, count(*) AS n FROM clean_calls
    UNION ALL
    SELECT 'calls' AS table_name, 'contact_id' AS column_name, count(contact_id) AS filled, count(*) AS n FROM clean_calls
    UNION ALL
    SELECT 'calls' AS table_name, 'call_owner_name' AS column_name, count(call_owner_name) AS filled, count(*) AS n FROM clean_calls
    UNION ALL
    SELECT 'calls' AS table_name, 'call_start_time' AS column_name, count(call_start_time) AS filled, count(*) AS n FROM clean_calls
    UNION ALL
    SELECT 'calls' AS table_name, 'duration_seconds' AS column_name, count(duration_seconds) AS filled, count(*) AS n FROM clean_calls
    UNION ALL
    SELECT 'calls' AS table_name, 'call_status' AS column_name, count(call_status) AS filled, count(*) AS n FROM clean_calls
    UNION ALL
    SELECT 'calls' AS table_name, 'call_type' AS column_name, count(call_type) AS filled, count(*) AS n FROM clean_calls
    UNION ALL
    SELECT 'calls' AS table_name, 'outgoing_call_status' AS column_name, count(outgoing_call_status) AS filled, count(*) AS n FROM clean_calls
    UNION ALL
    SELECT 'calls' AS table_name, 'scheduled_in_crm' AS column_name, count(scheduled_in_crm) AS filled, count(*) AS n FROM clean_calls
    UNION ALL
    SELECT 'calls' AS table_name, 'dialled_number' AS column_name, count(dialled_number) AS filled, count(*) AS n FROM clean_calls
    UNION ALL
    SELECT 'calls' AS table_name, 'tag' AS column_name, count(tag) AS filled, count(*) AS n FROM clean_calls
    UNION ALL
    SELECT 'contacts' AS table_name, 'contact_id' AS column_name, count(contact_id) AS filled, count(*) AS n FROM clean_contacts
    UNION ALL
    SELECT 'contacts' AS table_name, 'contact_owner_name' AS column_name, count(contact_owner_name) AS filled, count(*) AS n FROM clean_contacts
    UNION ALL
    SELECT 'contacts' AS table_name, 'created_time' AS column_name, count(created_time) AS filled, count(*) AS n FROM clean_contacts
    UNION ALL
    SELECT 'contacts' AS table_name, 'modified_time' AS column_name, count(modified_time) AS filled, count(*) AS n FROM clean_contacts
    UNION ALL
    SELECT 'deals' AS table_name, 'deal_id' AS column_name, count(deal_id) AS filled, count(*) AS n FROM clean_deals
    UNION ALL
    SELECT 'deals' AS table_name, 'contact_name' AS column_name, count(contact_name) AS filled, count(*) AS n FROM clean_deals
    UNION ALL
    SELECT 'deals' AS table_name, 'deal_owner_name' AS column_name, count(deal_owner_name) AS filled, count(*) AS n FROM clean_deals
    UNION ALL
    SELECT 'deals' AS table_name, 'created_by' AS column_name, count(created_by) AS filled, count(*) AS n FROM clean_deals
    UNION ALL
    SELECT 'deals' AS table_name, 'created_time' AS column_name, count(created_time) AS filled, count(*) AS n FROM clean_deals
    UNION ALL
    SELECT 'deals' AS table_name, 'closing_date' AS column_name, count(closing_date) AS filled, count(*) AS n FROM clean_deals
    UNION ALL
    SELECT 'deals' AS table_name, 'stage' AS column_name, count(stage) AS filled, count(*) AS n FROM clean_deals
    UNION ALL
    SELECT 'deals' AS table_name, 'quality' AS column_name, count(quality) AS filled, count(*) AS n FROM clean_deals
    UNION ALL
    SELECT 'deals' AS table_name, 'lost_reason' AS column_name, count(lost_reason) AS filled, count(*) AS n FROM clean_deals
    UNION ALL
    SELECT 'deals' AS table_name, 'source' AS column_name, count(source) AS filled, count(*) AS n FROM clean_deals
    UNION ALL
    SELECT 'deals' AS table_name, 'campaign' AS column_name, count(campaign) AS filled, count(*) AS n FROM clean_deals
    UNION ALL
    SELECT 'deals' AS table_name, 'content' AS column_name, count(content) AS filled, count(*) AS n FROM clean_deals
    UNION ALL
    SELECT 'deals' AS table_name, 'term' AS column_name, count(term) AS filled, count(*) AS n FROM clean_deals
    UNION ALL
    SELECT 'deals' AS table_name, 'page' AS column_name, count(page) AS filled, count(*) AS n FROM clean_deals
    UNION ALL
    SELECT 'deals' AS table_name, 'product' AS column_name, count(product) AS filled, count(*) AS n FROM clean_deals
    UNION ALL
    SELECT 'deals' AS table_name, 'education_type' AS column_name, count(education_type) AS filled, count(*) AS n FROM clean_deals
    UNION ALL
    SELECT 'deals' AS table_name, 'payment_type' AS column_name, count(payment_type) AS filled, count(*) AS n FROM clean_deals
    UNION ALL
    SELECT 'deals' AS table_name, 'city' AS column_name, count(city) AS filled, count(*) AS n FROM clean_deals
    UNION ALL
    SELECT 'deals' AS table_name, 'level_of_deutsch' AS column_name, count(level_of_deutsch) AS filled, count(*) AS n FROM clean_deals
    UNION ALL
    SELECT 'deals' AS table_name, 'course_duration' AS column_name, count(course_duration) AS filled, count(*) AS n FROM clean_deals
    UNION ALL
    SELECT 'deals' AS table_name, 'months_of_study' AS column_name, count(months_of_study) AS filled, count(*) AS n FROM clean_deals
    UNION ALL
    SELECT 'deals' AS table_name, 'initial_amount_paid' AS column_name, count(initial_amount_paid) AS filled, count(*) AS n FROM clean_deals
    UNION ALL
    SELECT 'deals' AS table_name, 'offer_total_amount' AS column_name, count(offer_total_amount) AS filled, count(*) AS n FROM clean_deals
    UNION ALL
    SELECT 'deals' AS table_name, 'sla' AS column_name, count(sla) AS filled, count(*) AS n FROM clean_deals
    UNION ALL
    SELECT 'spend' AS table_name, 'spend_date' AS column_name, count(spend_date) AS filled, count(*) AS n FROM clean_spend
    UNION ALL
    SELECT 'spend' AS table_name, 'source' AS column_name, count(source) AS filled, count(*) AS n FROM clean_spend
    UNION ALL
    SELECT 'spend' AS table_name, 'campaign' AS column_name, count(campaign) AS filled, count(*) AS n FROM clean_spend
    UNION ALL
    SELECT 'spend' AS table_name, 'impressions' AS column_name, count(impressions) AS filled, count(*) AS n FROM clean_spend
    UNION ALL
    SELECT 'spend' AS table_name, 'clicks' AS column_name, count(clicks) AS filled, count(*) AS n FROM clean_spend
    UNION ALL
    SELECT 'spend' AS table_name, 'spend' AS column_name, count(spend) AS filled, count(*) AS n FROM clean_spend
),
r AS (
    SELECT table_name, column_name, filled::BIGINT AS filled, (n - filled)::BIGINT AS missing,
           CASE WHEN n > 0 THEN 100 * filled::DOUBLE / n ELSE 0.0 END AS fill_pct
    FROM c
)
SELECT table_name, column_name,
       (row_number() OVER (PARTITION BY table_name ORDER BY fill_pct, column_name))::INTEGER AS position,
       filled, missing, fill_pct
FROM r
