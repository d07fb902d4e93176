-- uses: clean_deals
-- Per stage and owner: deals, closed deals, whole days from creation to closing, open deals.
SELECT stage, deal_owner_name AS owner, count(*)::BIGINT AS deals,
       count(d)::BIGINT AS closed_deals,
       avg(d)::DOUBLE AS mean_days_to_close,
       quantile_cont(d, 0.5)::DOUBLE AS median_days_to_close,
       max(d)::INTEGER AS max_days_to_close,
       count(*) FILTER (WHERE closing_date IS NULL)::BIGINT AS open_deals,
       min(created_time) FILTER (WHERE closing_date IS NULL) AS oldest_open_created
FROM (SELECT *, CASE WHEN created_time IS NOT NULL AND closing_date IS NOT NULL
                     THEN date_diff('day', created_time::DATE, closing_date::DATE) END AS d
      FROM clean_deals)
GROUP BY stage, deal_owner_name
