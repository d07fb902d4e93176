-- uses: typed_deals, clean_deals
-- The ten products (as stored) with most revenue; empty when their revenue sums to 0 or less.
WITH g AS (
    SELECT product, coalesce(sum(initial_amount_paid), 0)::DECIMAL(18,2) AS revenue FROM clean_deals GROUP BY 1
),
top AS (
    SELECT (row_number() OVER (ORDER BY revenue DESC, product ASC NULLS LAST))::INTEGER AS position, product, revenue
    FROM g ORDER BY position LIMIT 10
)
SELECT * FROM top WHERE (SELECT sum(revenue) FROM top) > 0
