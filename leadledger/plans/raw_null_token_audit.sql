-- Per raw table and column: null cells, cells holding a null-marker text, and filled cells.
SELECT 'crm_calls' AS table_name, 'call_id' AS column_name,
       (count(*) FILTER (WHERE call_id IS NULL))::BIGINT AS null_cells,
       (count(*) FILTER (WHERE call_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')))::BIGINT AS token_cells,
       (count(*) FILTER (WHERE call_id IS NOT NULL AND call_id NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')))::BIGINT AS filled_cells
FROM crm_calls
UNION ALL
SELECT 'crm_calls' AS table_name, 'contact_id' AS column_name,
       (count(*) FILTER (WHERE contact_id IS NULL))::BIGINT AS null_cells,
       (count(*) FILTER (WHERE contact_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')))::BIGINT AS token_cells,
       (count(*) FILTER (WHERE contact_id IS NOT NULL AND contact_id NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')))::BIGINT AS filled_cells
FROM crm_calls
UNION ALL
SELECT 'crm_calls' AS table_name, 'call_owner_name' AS column_name,
       (count(*) FILTER (WHERE call_owner_name IS NULL))::BIGINT AS null_cells,
       (count(*) FILTER (WHERE call_owner_name IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')))::BIGINT AS token_cells,
       (count(*) FILTER (WHERE call_owner_name IS NOT NULL AND call_owner_name NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')))::BIGINT AS filled_cells
FROM crm_calls
UNION ALL
SELECT 'crm_calls' AS table_name, 'call_start_time' AS column_name,
       (count(*) FILTER (WHERE call_start_time IS NULL))::BIGINT AS null_cells,
       (count(*) FILTER (WHERE call_start_time IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')))::BIGINT AS token_cells,
       (count(*) FILTER (WHERE call_start_time IS NOT NULL AND call_start_time NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')))::BIGINT AS filled_cells
FROM crm_calls
UNION ALL
SELECT 'crm_calls' AS table_name, 'call_duration_seconds' AS column_name,
       (count(*) FILTER (WHERE call_duration_seconds IS NULL))::BIGINT AS null_cells,
       (count(*) FILTER (WHERE call_duration_seconds IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')))::BIGINT AS token_cells,
       (count(*) FILTER (WHERE call_duration_seconds IS NOT NULL AND call_duration_seconds NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')))::BIGINT AS filled_cells
FROM crm_calls
UNION ALL
SELECT 'crm_calls' AS table_name, 'call_status' AS column_name,
       (count(*) FILTER (WHERE call_status IS NULL))::BIGINT AS null_cells,
       (count(*) FILTER (WHERE call_status IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')))::BIGINT AS token_cells,
       (count(*) FILTER (WHERE call_status IS NOT NULL AND call_status NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')))::BIGINT AS filled_cells
FROM crm_calls
UNION ALL
SELECT 'crm_calls' AS table_name, 'call_type' AS column_name,
       (count(*) FILTER (WHERE call_type IS NULL))::BIGINT AS null_cells,
       (count(*) FILTER (WHERE call_type IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')))::BIGINT AS token_cells,
       (count(*) FILTER (WHERE call_type IS NOT NULL AND call_type NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')))::BIGINT AS filled_cells
FROM crm_calls
UNION ALL
SELECT 'crm_calls' AS table_name, 'outgoing_call_status' AS column_name,
       (count(*) FILTER (WHERE outgoing_call_status IS NULL))::BIGINT AS null_cells,
       (count(*) FILTER (WHERE outgoing_call_status IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')))::BIGINT AS token_cells,
       (count(*) FILTER (WHERE outgoing_call_status IS NOT NULL AND outgoing_call_status NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')))::BIGINT AS filled_cells
FROM crm_calls
UNION ALL
SELECT 'crm_calls' AS table_name, 'scheduled_in_crm' AS column_name,
       (count(*) FILTER (WHERE scheduled_in_crm IS NULL))::BIGINT AS null_cells,
       (count(*) FILTER (WHERE scheduled_in_crm IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')))::BIGINT AS token_cells,
       (count(*) FILTER (WHERE scheduled_in_crm IS NOT NULL AND scheduled_in_crm NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')))::BIGINT AS filled_cells
FROM crm_calls
UNION ALL
SELECT 'crm_calls' AS table_name, 'dialled_number' AS column_name,
       (count(*) FILTER (WHERE dialled_number IS NULL))::BIGINT AS null_cells,
       (count(*) FILTER (WHERE dialled_number IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')))::BIGINT AS token_cells,
       (count(*) FILTER (WHERE dialled_number IS NOT NULL AND dialled_number NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')))::BIGINT AS filled_cells
FROM crm_calls
UNION ALL
SELECT 'crm_calls' AS table_name, 'tag' AS column_name,
       (count(*) FILTER (WHERE tag IS NULL))::BIGINT AS null_cells,
       (count(*) FILTER (WHERE tag IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')))::BIGINT AS token_cells,
       (count(*) FILTER (WHERE tag IS NOT NULL AND tag NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')))::BIGINT AS filled_cells
FROM crm_calls
UNION ALL
SELECT 'crm_contacts' AS table_name, 'contact_id' AS column_name,
       (count(*) FILTER (WHERE contact_id IS NULL))::BIGINT AS null_cells,
       (count(*) FILTER (WHERE contact_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')))::BIGINT AS token_cells,
       (count(*) FILTER (WHERE contact_id IS NOT NULL AND contact_id NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')))::BIGINT AS filled_cells
FROM crm_contacts
UNION ALL
SELECT 'crm_contacts' AS table_name, 'contact_owner_name' AS column_name,
       (count(*) FILTER (WHERE contact_owner_name IS NULL))::BIGINT AS null_cells,
       (count(*) FILTER (WHERE contact_owner_name IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')))::BIGINT AS token_cells,
       (count(*) FILTER (WHERE contact_owner_name IS NOT NULL AND contact_owner_name NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')))::BIGINT AS filled_cells
FROM crm_contacts
UNION ALL
SELECT 'crm_contacts' AS table_name, 'created_time' AS column_name,
       (count(*) FILTER (WHERE created_time IS NULL))::BIGINT AS null_cells,
       (count(*) FILTER (WHERE created_time IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')))::BIGINT AS token_cells,
       (count(*) FILTER (WHERE created_time IS NOT NULL AND created_time NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')))::BIGINT AS filled_cells
FROM crm_contacts
UNION ALL
SELECT 'crm_contacts' AS table_name, 'modified_time' AS column_name,
       (count(*) FILTER (WHERE modified_time IS NULL))::BIGINT AS null_cells,
       (count(*) FILTER (WHERE modified_time IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')))::BIGINT AS token_cells,
       (count(*) FILTER (WHERE modified_time IS NOT NULL AND modified_time NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')))::BIGINT AS filled_cells
FROM crm_contacts
UNION ALL
SELECT 'crm_deals' AS table_name, 'deal_id' AS column_name,
       (count(*) FILTER (WHERE deal_id IS NULL))::BIGINT AS null_cells,
       (count(*) FILTER (WHERE deal_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')))::BIGINT AS token_cells,
       (count(*) FILTER (WHERE deal_id IS NOT NULL AND deal_id NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')))::BIGINT AS filled_cells
FROM crm_deals
UNION ALL
SELECT 'crm_deals' AS table_name, 'contact_name' AS column_name,
       (count(*) FILTER (WHERE contact_name IS NULL))::BIGINT AS null_cells,
       (count(*) FILTER (WHERE contact_name IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')))::BIGINT AS token_cells,
       (count(*) FILTER (WHERE contact_name IS NOT NULL AND contact_name NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')))::BIGINT AS filled_cells
FROM crm_deals
UNION ALL
SELECT 'crm_deals' AS table_name, 'deal_owner_name' AS column_name,
       (count(*) FILTER (WHERE deal_owner_name IS NULL))::BIGINT AS null_cells,
       (count(*) FILTER (WHERE deal_owner_name IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')))::BIGINT AS token_cells,
       (count(*) FILTER (WHERE deal_owner_name IS NOT NULL AND deal_owner_name NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')))::BIGINT AS filled_cells
FROM crm_deals
UNION ALL
SELECT 'crm_deals' AS table_name, 'created_by' AS column_name,
       (count(*) FILTER (WHERE created_by IS NULL))::BIGINT AS null_cells,
       (count(*) FILTER (WHERE created_by IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')))::BIGINT AS token_cells,
       (count(*) FILTER (WHERE created_by IS NOT NULL AND created_by NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')))::BIGINT AS filled_cells
FROM crm_deals
UNION ALL
SELECT 'crm_deals' AS table_name, 'created_time' AS column_name,
       (count(*) FILTER (WHERE created_time IS NULL))::BIGINT AS null_cells,
       (count(*) FILTER (WHERE created_time IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')))::BIGINT AS token_cells,
       (count(*) FILTER (WHERE created_time IS NOT NULL AND created_time NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')))::BIGINT AS filled_cells
FROM crm_deals
UNION ALL
SELECT 'crm_deals' AS table_name, 'closing_date' AS column_name,
       (count(*) FILTER (WHERE closing_date IS NULL))::BIGINT AS null_cells,
       (count(*) FILTER (WHERE closing_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')))::BIGINT AS token_cells,
       (count(*) FILTER (WHERE closing_date IS NOT NULL AND closing_date NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')))::BIGINT AS filled_cells
FROM crm_deals
UNION ALL
SELECT 'crm_deals' AS table_name, 'stage' AS column_name,
       (count(*) FILTER (WHERE stage IS NULL))::BIGINT AS null_cells,
       (count(*) FILTER (WHERE stage IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')))::BIGINT AS token_cells,
       (count(*) FILTER (WHERE stage IS NOT NULL AND stage NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')))::BIGINT AS filled_cells
FROM crm_deals
UNION ALL
SELECT 'crm_deals' AS table_name, 'quality' AS column_name,
       (count(*) FILTER (WHERE quality IS NULL))::BIGINT AS null_cells,
       (count(*) FILTER (WHERE quality IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')))::BIGINT AS token_cells,
       (count(*) FILTER (WHERE quality IS NOT NULL AND quality NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')))::BIGINT AS filled_cells
FROM crm_deals
UNION ALL
SELECT 'crm_deals' AS table_name, 'lost_reason' AS column_name,
       (count(*) FILTER (WHERE lost_reason IS NULL))::BIGINT AS null_cells,
       (count(*) FILTER (WHERE lost_reason IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')))::BIGINT AS token_cells,
       (count(*) FILTER (WHERE lost_reason IS NOT NULL AND lost_reason NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')))::BIGINT AS filled_cells
FROM crm_deals
UNION ALL
SELECT 'crm_deals' AS table_name, 'source' AS column_name,
       (count(*) FILTER (WHERE source IS NULL))::BIGINT AS null_cells,
       (count(*) FILTER (WHERE source IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')))::BIGINT AS token_cells,
       (count(*) FILTER (WHERE source IS NOT NULL AND source NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')))::BIGINT AS filled_cells
FROM crm_deals
UNION ALL
SELECT 'crm_deals' AS table_name, 'campaign' AS column_name,
       (count(*) FILTER (WHERE campaign IS NULL))::BIGINT AS null_cells,
       (count(*) FILTER (WHERE campaign IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')))::BIGINT AS token_cells,
       (count(*) FILTER (WHERE campaign IS NOT NULL AND campaign NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')))::BIGINT AS filled_cells
FROM crm_deals
UNION ALL
SELECT 'crm_deals' AS table_name, 'content' AS column_name,
       (count(*) FILTER (WHERE content IS NULL))::BIGINT AS null_cells,
       (count(*) FILTER (WHERE content IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')))::BIGINT AS token_cells,
       (count(*) FILTER (WHERE content IS NOT NULL AND content NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')))::BIGINT AS filled_cells
FROM crm_deals
UNION ALL
SELECT 'crm_deals' AS table_name, 'term' AS column_name,
       (count(*) FILTER (WHERE term IS NULL))::BIGINT AS null_cells,
       (count(*) FILTER (WHERE term IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')))::BIGINT AS token_cells,
       (count(*) FILTER (WHERE term IS NOT NULL AND term NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')))::BIGINT AS filled_cells
FROM crm_deals
UNION ALL
SELECT 'crm_deals' AS table_name, 'page' AS column_name,
       (count(*) FILTER (WHERE page IS NULL))::BIGINT AS null_cells,
       (count(*) FILTER (WHERE page IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')))::BIGINT AS token_cells,
       (count(*) FILTER (WHERE page IS NOT NULL AND page NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')))::BIGINT AS filled_cells
FROM crm_deals
UNION ALL
SELECT 'crm_deals' AS table_name, 'product' AS column_name,
       (count(*) FILTER (WHERE product IS NULL))::BIGINT AS null_cells,
       (count(*) FILTER (WHERE product IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')))::BIGINT AS token_cells,
       (count(*) FILTER (WHERE product IS NOT NULL AND product NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')))::BIGINT AS filled_cells
FROM crm_deals
UNION ALL
SELECT 'crm_deals' AS table_name, 'education_type' AS column_name,
       (count(*) FILTER (WHERE education_type IS NULL))::BIGINT AS null_cells,
       (count(*) FILTER (WHERE education_type IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')))::BIGINT AS token_cells,
       (count(*) FILTER (WHERE education_type IS NOT NULL AND education_type NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')))::BIGINT AS filled_cells
FROM crm_deals
UNION ALL
SELECT 'crm_deals' AS table_name, 'payment_type' AS column_name,
       (count(*) FILTER (WHERE payment_type IS NULL))::BIGINT AS null_cells,
       (count(*) FILTER (WHERE payment_type IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')))::BIGINT AS token_cells,
       (count(*) FILTER (WHERE payment_type IS NOT NULL AND payment_type NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')))::BIGINT AS filled_cells
FROM crm_deals
UNION ALL
SELECT 'crm_deals' AS table_name, 'city' AS column_name,
       (count(*) FILTER (WHERE city IS NULL))::BIGINT AS null_cells,
       (count(*) FILTER (WHERE city IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')))::BIGINT AS token_cells,
       (count(*) FILTER (WHERE city IS NOT NULL AND city NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')))::BIGINT AS filled_cells
FROM crm_deals
UNION ALL
SELECT 'crm_deals' AS table_name, 'level_of_deutsch' AS column_name,
       (count(*) FILTER (WHERE level_of_deutsch IS NULL))::BIGINT AS null_cells,
       (count(*) FILTER (WHERE level_of_deutsch IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')))::BIGINT AS token_cells,
       (count(*) FILTER (WHERE level_of_deutsch IS NOT NULL AND level_of_deutsch NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')))::BIGINT AS filled_cells
FROM crm_deals
UNION ALL
SELECT 'crm_deals' AS table_name, 'course_duration' AS column_name,
       (count(*) FILTER (WHERE course_duration IS NULL))::BIGINT AS null_cells,
       (count(*) FILTER (WHERE course_duration IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')))::BIGINT AS token_cells,
       (count(*) FILTER (WHERE course_duration IS NOT NULL AND course_duration NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')))::BIGINT AS filled_cells
FROM crm_deals
UNION ALL
SELECT 'crm_deals' AS table_name, 'months_of_study' AS column_name,
       (count(*) FILTER (WHERE months_of_study IS NULL))::BIGINT AS null_cells,
       (count(*) FILTER (WHERE months_of_study IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')))::BIGINT AS token_cells,
       (count(*) FILTER (WHERE months_of_study IS NOT NULL AND months_of_study NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')))::BIGINT AS filled_cells
FROM crm_deals
UNION ALL
SELECT 'crm_deals' AS table_name, 'initial_amount_paid' AS column_name,
       (count(*) FILTER (WHERE initial_amount_paid IS NULL))::BIGINT AS null_cells,
       (count(*) FILTER (WHERE initial_amount_paid IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')))::BIGINT AS token_cells,
       (count(*) FILTER (WHERE initial_amount_paid IS NOT NULL AND initial_amount_paid NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')))::BIGINT AS filled_cells
FROM crm_deals
UNION ALL
SELECT 'crm_deals' AS table_name, 'offer_total_amount' AS column_name,
       (count(*) FILTER (WHERE offer_total_amount IS NULL))::BIGINT AS null_cells,
       (count(*) FILTER (WHERE offer_total_amount IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')))::BIGINT AS token_cells,
       (count(*) FILTER (WHERE offer_total_amount IS NOT NULL AND offer_total_amount NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')))::BIGINT AS filled_cells
FROM crm_deals
UNION ALL
SELECT 'crm_deals' AS table_name, 'sla' AS column_name,
       (count(*) FILTER (WHERE sla IS NULL))::BIGINT AS null_cells,
       (count(*) FILTER (WHERE sla IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')))::BIGINT AS token_cells,
       (count(*) FILTER (WHERE sla IS NOT NULL AND sla NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')))::BIGINT AS filled_cells
FROM crm_deals
UNION ALL
SELECT 'ad_spend' AS table_name, 'spend_date' AS column_name,
       (count(*) FILTER (WHERE spend_date IS NULL))::BIGINT AS null_cells,
       (count(*) FILTER (WHERE spend_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')))::BIGINT AS token_cells,
       (count(*) FILTER (WHERE spend_date IS NOT NULL AND spend_date NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')))::BIGINT AS filled_cells
FROM ad_spend
UNION ALL
SELECT 'ad_spend' AS table_name, 'source' AS column_name,
       (count(*) FILTER (WHERE source IS NULL))::BIGINT AS null_cells,
       (count(*) FILTER (WHERE source IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')))::BIGINT AS token_cells,
       (count(*) FILTER (WHERE source IS NOT NULL AND source NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')))::BIGINT AS filled_cells
FROM ad_spend
UNION ALL
SELECT 'ad_spend' AS table_name, 'campaign' AS column_name,
       (count(*) FILTER (WHERE campaign IS NULL))::BIGINT AS null_cells,
       (count(*) FILTER (WHERE campaign IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')))::BIGINT AS token_cells,
       (count(*) FILTER (WHERE campaign IS NOT NULL AND campaign NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')))::BIGINT AS filled_cells
FROM ad_spend
UNION ALL
SELECT 'ad_spend' AS table_name, 'impressions' AS column_name,
       (count(*) FILTER (WHERE impressions IS NULL))::BIGINT AS null_cells,
       (count(*) FILTER (WHERE impressions IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')))::BIGINT AS token_cells,
       (count(*) FILTER (WHERE impressions IS NOT NULL AND impressions NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')))::BIGINT AS filled_cells
FROM ad_spend
UNION ALL
SELECT 'ad_spend' AS table_name, 'clicks' AS column_name,
       (count(*) FILTER (WHERE clicks IS NULL))::BIGINT AS null_cells,
       (count(*) FILTER (WHERE clicks IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')))::BIGINT AS token_cells,
       (count(*) FILTER (WHERE clicks IS NOT NULL AND clicks NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')))::BIGINT AS filled_cells
FROM ad_spend
UNION ALL
SELECT 'ad_spend' AS table_name, 'spend' AS column_name,
       (count(*) FILTER (WHERE spend IS NULL))::BIGINT AS null_cells,
       (count(*) FILTER (WHERE spend IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')))::BIGINT AS token_cells,
       (count(*) FILTER (WHERE spend IS NOT NULL AND spend NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')))::BIGINT AS filled_cells
FROM ad_spend
