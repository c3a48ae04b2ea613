SELECT order_id, payment_type, payment_installments, payment_value
FROM raw_payments
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY payment_value DESC NULLS LAST, payment_type NULLS LAST,
        payment_installments NULLS LAST) = 1
