-- uses: star_view
SELECT purchase_year AS year, purchase_month AS month, month_name, product_category,
    sum(total_revenue)::DECIMAL(18, 2) AS monthly_revenue,
    (rank() OVER (PARTITION BY year, month ORDER BY monthly_revenue DESC NULLS LAST))::INT
        AS revenue_rank
FROM star_view GROUP BY year, month, month_name, product_category
