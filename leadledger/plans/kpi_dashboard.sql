-- uses: enriched_deals, clean_spend
-- Headline figures in one row; ratios are 0 when their denominator is 0.
WITH d AS (
    SELECT
        coalesce(sum(initial_amount_paid), 0)::DECIMAL(18,2) AS revenue,
        count(DISTINCT deal_id) AS leads,
        count(DISTINCT CASE WHEN is_paid THEN deal_id END) AS buyers,
        sum(CASE WHEN is_paid THEN initial_amount_paid END)::DOUBLE AS paid_sum,
        count(*) FILTER (WHERE is_paid) AS paid_rows
    FROM enriched_deals
),
s AS (SELECT coalesce(sum(spend), 0)::DECIMAL(18,2) AS spend FROM clean_spend)
SELECT
    d.revenue,
    s.spend,
    CASE WHEN s.spend <> 0 THEN 100 * (d.revenue - s.spend)::DOUBLE / s.spend::DOUBLE ELSE 0.0 END AS romi_pct,
    d.leads::BIGINT AS leads,
    d.buyers::BIGINT AS buyers,
    CASE WHEN d.leads <> 0 THEN 100 * d.buyers::DOUBLE / d.leads::DOUBLE ELSE 0.0 END AS conversion_pct,
    CASE WHEN d.buyers > 0 AND d.paid_rows > 0 THEN d.paid_sum / d.paid_rows ELSE 0.0 END AS arpu,
    CASE WHEN d.buyers > 0 THEN s.spend::DOUBLE / d.buyers ELSE 0.0 END AS cac
FROM d, s
