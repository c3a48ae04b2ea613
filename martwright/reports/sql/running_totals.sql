-- uses: star_view
SELECT purchase_year AS year, purchase_month AS month, month_name,
    sum(total_revenue)::DECIMAL(18, 2) AS monthly_revenue,
    count(DISTINCT order_id) AS monthly_orders,
    (sum(monthly_revenue) OVER (ORDER BY year, month))::DECIMAL(18, 2) AS running_total_revenue,
    (sum(monthly_orders) OVER (ORDER BY year, month))::BIGINT AS running_total_orders
FROM star_view GROUP BY year, month, month_name
