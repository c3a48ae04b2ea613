-- uses: star_view
SELECT customer_id, max(purchase_date) AS last_order_date,
    (max(max(purchase_date)) OVER () - last_order_date + 1)::INT AS recency_days,
    count(DISTINCT order_id) AS frequency,
    coalesce(sum(total_revenue), 0)::DECIMAL(18, 2) AS monetary
FROM star_view GROUP BY customer_id
