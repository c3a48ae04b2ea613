-- uses: current_orders, largest_payment_per_order
WITH paid AS (
    SELECT largest.*, count(DISTINCT payment_sequential) AS payments
    FROM largest_payment_per_order largest JOIN raw_payments USING (order_id) GROUP BY ALL
)
SELECT order_id,
    CASE WHEN record_no IS NULL THEN 'no_order' WHEN payments IS NULL THEN 'unpaid'
        ELSE 'matched' END AS match_status,
    order_status, payment_type, payment_installments, payment_value,
    coalesce(payments, 0) AS payment_count
FROM current_orders FULL JOIN paid USING (order_id)
