-- uses: timed_orders
SELECT order_id, customer_id, order_status, order_purchase_timestamp AS purchase_timestamp,
    order_delivered_customer_date AS delivered_timestamp,
    order_estimated_delivery_date AS estimated_timestamp, record_no, export_date
FROM timed_orders
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY record_no DESC) = 1
