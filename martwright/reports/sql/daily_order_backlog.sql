-- uses: dim_date, star_view
SELECT full_date AS backlog_date, seller_state, count(*) AS open_items,
    count(DISTINCT order_id) AS open_orders,
    coalesce(sum(total_revenue), 0)::DECIMAL(18, 2) AS open_revenue
FROM star_view
JOIN dim_date ON full_date >= purchase_date AND full_date < delivered_timestamp::DATE
GROUP BY ALL
