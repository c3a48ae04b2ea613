-- uses: dim_date, star_view
SELECT d.*, count(DISTINCT order_id) AS total_orders,
    coalesce(sum(total_revenue), 0)::DECIMAL(18, 2) AS total_revenue
FROM dim_date d LEFT JOIN star_view ON purchase_date = full_date
GROUP BY ALL
