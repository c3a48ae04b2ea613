-- uses: star_view
SELECT customer_id, customer_state, count(DISTINCT order_id) AS total_orders,
    sum(total_revenue)::DECIMAL(18, 2) AS total_spent,
    sign(sum(review_score)) * ((200 * abs(sum(review_score)) + count(*)) // (2 * count(*))) / 100
        AS avg_review,
    (ntile(4) OVER (ORDER BY total_spent DESC NULLS LAST, customer_id))::INT AS revenue_quartile,
    ['Champion', 'High Value', 'Mid Value', 'Low Value'][revenue_quartile] AS customer_tier
FROM star_view GROUP BY customer_id, customer_state
