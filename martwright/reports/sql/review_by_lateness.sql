-- uses: star_view
WITH category_orders AS (
    SELECT DISTINCT product_category, is_late, order_id, review_score
    FROM star_view WHERE delivered_timestamp IS NOT NULL
)
SELECT product_category, is_late, count(*) AS total_orders,
    count(*) FILTER (review_score BETWEEN 1 AND 5) AS reviewed_orders,
    avg(review_score) FILTER (review_score BETWEEN 1 AND 5) AS avg_score,
    count(*) FILTER (review_score IN (1, 2)) / nullif(reviewed_orders, 0) * 100 AS low_score_pct
FROM category_orders GROUP BY product_category, is_late
