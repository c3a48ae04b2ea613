-- uses: star_view
WITH totals AS (
    SELECT seller_id, seller_state, seller_city, count(DISTINCT order_id) AS total_orders,
        sum(total_revenue)::DECIMAL(18, 2) AS total_revenue, count(*) AS n,
        sum(review_score) AS stars, sum(delivery_days * 10)::HUGEINT AS tenths
    FROM star_view GROUP BY ALL
)
SELECT * EXCLUDE (n, stars, tenths),
    sign(stars) * ((200 * abs(stars) + n) // (2 * n)) / 100 AS avg_review,
    sign(tenths) * ((2 * abs(tenths) + n) // (2 * n)) / 10 AS avg_delivery_days,
    (row_number() OVER (
        PARTITION BY seller_state ORDER BY total_revenue DESC NULLS LAST, seller_id))::INT
        AS state_rank
FROM totals
