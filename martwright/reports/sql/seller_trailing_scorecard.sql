-- uses: star_view
WITH seller_orders AS (
    SELECT seller_id, purchase_date, order_id, is_late, review_score, sum(total_revenue) AS revenue
    FROM star_view GROUP BY ALL
)
SELECT d.seller_id, d.purchase_date, coalesce(sum(revenue), 0)::DECIMAL(18, 2) AS revenue_90d,
    count(*) AS orders_90d, count(*) FILTER (is_late) AS late_orders_90d,
    avg(review_score) FILTER (review_score BETWEEN 1 AND 5) AS avg_review_90d
FROM (SELECT DISTINCT seller_id, purchase_date FROM seller_orders) d
JOIN seller_orders o
    ON o.seller_id = d.seller_id AND d.purchase_date - o.purchase_date BETWEEN 0 AND 89
GROUP BY ALL
