-- uses: star_view
SELECT purchase_year AS year, purchase_month AS month, month_name,
    coalesce(sum(total_revenue), 0)::DECIMAL(18, 2) AS total_revenue,
    count(DISTINCT order_id) AS total_orders, count(*) AS total_items,
    round_even(coalesce(sum(total_revenue), 0)::DOUBLE / total_orders * 100, 0) / 100
        AS avg_order_value,
    round_even(avg(review_score) * 100, 0) / 100 AS avg_review_score,
    count(*) FILTER (is_late) AS late_deliveries,
    round_even((1 - late_deliveries / total_items) * 100 * 100, 0) / 100 AS on_time_rate
FROM star_view GROUP BY purchase_year, purchase_month, month_name
