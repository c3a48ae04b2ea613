-- uses: star_view
SELECT product_category, coalesce(sum(total_revenue), 0)::DECIMAL(18, 2) AS total_revenue,
    count(DISTINCT order_id) AS total_orders,
    round_even(coalesce(sum(total_revenue), 0)::DOUBLE / total_orders * 100, 0) / 100
        AS avg_order_value,
    round_even(avg(review_score) * 100, 0) / 100 AS avg_review_score,
    round_even(avg(delivery_days) * 100, 0) / 100 AS avg_delivery_days,
    round_even(count(*) FILTER (is_late) / total_orders * 100 * 100, 0) / 100 AS late_rate,
    count(DISTINCT seller_id) AS total_sellers
FROM star_view GROUP BY product_category
