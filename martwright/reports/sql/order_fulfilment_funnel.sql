-- uses: timed_orders
WITH latest AS (
    SELECT *, date_diff('second', order_purchase_timestamp, order_approved_at) AS approval,
        date_diff('second', order_approved_at, order_delivered_carrier_date) AS handling,
        date_diff('second', order_delivered_carrier_date, order_delivered_customer_date) AS transit
    FROM timed_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY record_no DESC) = 1
)
SELECT date_trunc('month', purchase_date)::DATE AS purchase_month, count(*) AS placed,
    count(order_approved_at) AS approved, count(order_delivered_carrier_date) AS shipped,
    count(order_delivered_customer_date) AS delivered,
    count(*) FILTER (order_status = 'canceled') AS canceled,
    avg(approval) FILTER (approval >= 0) / 3600 AS avg_approval_hours,
    avg(handling) FILTER (handling >= 0) / 3600 AS avg_handling_hours,
    avg(transit) FILTER (transit >= 0) / 3600 AS avg_transit_hours
FROM latest WHERE purchase_date IS NOT NULL GROUP BY 1
