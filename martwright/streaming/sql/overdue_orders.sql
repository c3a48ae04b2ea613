-- uses: current_orders
WITH dated AS (
    SELECT *, estimated_timestamp::DATE AS estimated_date,
        (SELECT max(export_date) FROM raw_orders) AS today
    FROM current_orders
)
SELECT order_id, customer_id, order_status, estimated_date,
    (today - estimated_date)::INT AS days_overdue
FROM dated
WHERE estimated_date < today AND delivered_timestamp IS NULL
    AND coalesce(order_status, '') NOT IN ('delivered', 'canceled', 'unavailable')
