-- uses: star_view
WITH best AS (
    SELECT seller_id, product_category AS top_category
    FROM star_view GROUP BY seller_id, product_category
    QUALIFY row_number() OVER (
        PARTITION BY seller_id ORDER BY coalesce(sum(total_revenue), 0) DESC, product_category) = 1
)
SELECT seller_id, seller_state, seller_city,
    coalesce(sum(total_revenue), 0)::DECIMAL(18, 2) AS total_revenue,
    count(DISTINCT order_id) AS total_orders,
    round_even(avg(review_score) * 100, 0) / 100 AS avg_review_score,
    round_even(avg(delivery_days) * 100, 0) / 100 AS avg_delivery_days,
    round_even(count(*) FILTER (is_late) / total_orders * 100 * 100, 0) / 100 AS late_rate,
    top_category
FROM star_view JOIN best USING (seller_id)
GROUP BY seller_id, seller_state, seller_city, top_category
