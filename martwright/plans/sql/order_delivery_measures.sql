-- uses: timed_orders
SELECT DISTINCT * EXCLUDE (export_date, customer_id) FROM timed_orders
