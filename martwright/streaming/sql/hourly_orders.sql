-- uses: timed_orders
SELECT date_trunc('hour', order_purchase_timestamp) AS hour_start,
    count(DISTINCT order_id) AS order_count,
    count(DISTINCT order_id) FILTER (order_status = 'delivered') AS delivered_count,
    count(DISTINCT order_id) FILTER (order_status = 'canceled') AS canceled_count
FROM timed_orders WHERE order_purchase_timestamp IS NOT NULL GROUP BY ALL
