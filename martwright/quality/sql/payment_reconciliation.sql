WITH bills AS (
    SELECT order_id, count(*) AS items,
        coalesce(sum(price), 0) + coalesce(sum(freight_value), 0) AS amount
    FROM (FROM raw_order_items
        QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY record_no) = 1)
    GROUP BY order_id
), receipts AS (
    SELECT order_id, count(*) AS payments, sum(payment_value) AS amount
    FROM (FROM raw_payments QUALIFY row_number() OVER (
        PARTITION BY order_id, payment_sequential ORDER BY record_no) = 1)
    GROUP BY order_id
)
SELECT order_id, coalesce(items, 0) AS item_count, coalesce(payments, 0) AS payment_count,
    coalesce(bills.amount, 0)::DECIMAL(18, 2) AS billed,
    coalesce(receipts.amount, 0)::DECIMAL(18, 2) AS paid,
    (paid - billed)::DECIMAL(18, 2) AS difference,
    CASE WHEN item_count = 0 THEN 'no_items' WHEN payment_count = 0 THEN 'no_payment'
        WHEN difference = 0 THEN 'matched' WHEN difference > 0 THEN 'overpaid'
        ELSE 'underpaid' END AS status
FROM bills FULL JOIN receipts USING (order_id)
