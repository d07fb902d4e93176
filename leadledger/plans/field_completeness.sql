-- uses: enriched_deals
-- Per column of cleaned deals plus is_paid: filled, missing, fill rate; least filled first.
WITH counts AS (
    UNPIVOT (
        SELECT count(COLUMNS(* EXCLUDE (row_seq, level_clean, city_clean, product_clean)))
        FROM enriched_deals
    ) ON COLUMNS(*) INTO NAME column_name VALUE filled
),
n AS (SELECT count(*) AS n FROM enriched_deals),
rated AS (
    SELECT column_name, filled::BIGINT AS filled, (n.n - filled)::BIGINT AS missing,
           CASE WHEN n.n > 0 THEN 100 * filled::DOUBLE / n.n ELSE 0.0 END AS fill_pct
    FROM counts, n
)
SELECT (row_number() OVER (ORDER BY fill_pct, column_name))::INTEGER AS position,
       column_name, filled, missing, fill_pct
FROM rated
