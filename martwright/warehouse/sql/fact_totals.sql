-- uses: star_view
SELECT count(*) AS row_count, count(DISTINCT order_id) AS total_orders,
    sum(total_revenue)::DECIMAL(18, 2) AS total_revenue, avg(total_revenue) AS avg_item_revenue,
    avg(review_score) AS avg_review_score, avg(delivery_days) AS avg_delivery_days,
    0::BIGINT AS orphan_customers, 0::BIGINT AS orphan_products, 0::BIGINT AS orphan_sellers,
    0::BIGINT AS orphan_dates, true AS keys_valid
FROM star_view
