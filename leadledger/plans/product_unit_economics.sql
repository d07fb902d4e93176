-- uses: enriched_deals, clean_spend
-- Unit economics per product among paid deals, with one global CAC; total last.
WITH paid AS (SELECT * FROM enriched_deals WHERE is_paid),
c AS (
    SELECT CASE WHEN (SELECT count(deal_id) FROM paid) > 0
                THEN (SELECT coalesce(sum(spend), 0) FROM clean_spend)::DOUBLE / (SELECT count(deal_id) FROM paid)
                ELSE 0.0 END AS cac
),
detail AS (
    SELECT 'detail' AS row_kind, product_clean AS product, count(deal_id)::BIGINT AS buyers,
           coalesce(sum(initial_amount_paid), 0)::DECIMAL(18,2) AS revenue,
           coalesce(sum(initial_amount_paid)::DOUBLE / nullif(count(initial_amount_paid), 0), 0.0) AS avg_first_payment,
           coalesce(sum(offer_total_amount)::DOUBLE / nullif(count(offer_total_amount), 0), 0.0) AS avg_offer
    FROM paid GROUP BY product_clean
),
total AS (
    SELECT 'total' AS row_kind, NULL::VARCHAR AS product, count(deal_id)::BIGINT AS buyers,
           coalesce(sum(initial_amount_paid), 0)::DECIMAL(18,2) AS revenue,
           coalesce(sum(initial_amount_paid)::DOUBLE / nullif(count(initial_amount_paid), 0), 0.0) AS avg_first_payment,
           coalesce(sum(offer_total_amount)::DOUBLE / nullif(count(offer_total_amount), 0), 0.0) AS avg_offer
    FROM paid
)
SELECT (row_number() OVER (ORDER BY buyers DESC, product ASC NULLS LAST))::INTEGER AS position,
       row_kind, product, buyers, revenue, avg_first_payment, avg_offer, c.cac,
       avg_first_payment - c.cac AS margin
FROM detail, c
UNION ALL
SELECT ((SELECT count(*) FROM detail) + 1)::INTEGER, row_kind, product, buyers, revenue,
       avg_first_payment, avg_offer, c.cac, avg_first_payment - c.cac
FROM total, c
