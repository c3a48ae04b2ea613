-- uses: star_view
WITH products AS (
    SELECT product_id, coalesce(sum(total_revenue), 0)::DECIMAL(18, 2) AS total_revenue
    FROM star_view GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER best_first AS revenue_rank,
        (sum(total_revenue) OVER best_first)::DECIMAL(18, 2) AS cumulative_revenue,
        sum(total_revenue) OVER () AS overall
    FROM products WINDOW best_first AS (ORDER BY total_revenue DESC, product_id)
)
SELECT * EXCLUDE (overall),
    cumulative_revenue::DOUBLE / nullif(overall, 0)::DOUBLE * 100 AS cumulative_share_pct,
    CASE WHEN cumulative_revenue - total_revenue < overall * 0.80 THEN 'A'
        WHEN cumulative_revenue - total_revenue < overall * 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
