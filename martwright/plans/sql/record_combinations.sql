-- All combinations of order, customer, item, product and seller records, of any status.
-- uses: timed_orders, product_records, latest_review_per_order, largest_payment_per_order
SELECT o.* EXCLUDE (record_no, export_date),
    customer_city, customer_state, customer_zip_code_prefix AS customer_zip,
    order_item_id, i.seller_id, price, freight_value,
    p.* EXCLUDE (record_no, export_date),
    seller_city, seller_state, seller_zip_code_prefix AS seller_zip,
    review_score, review_creation_date, payment_type, payment_installments, payment_value,
    [o.record_no, c.record_no, i.record_no, p.record_no, s.record_no] AS record_numbers
FROM timed_orders o
JOIN raw_customers c ON c.customer_id = o.customer_id
JOIN raw_order_items i ON i.order_id = o.order_id
JOIN product_records p ON p.product_id = i.product_id
JOIN raw_sellers s ON s.seller_id = i.seller_id
LEFT JOIN latest_review_per_order r ON r.order_id = o.order_id
LEFT JOIN largest_payment_per_order m ON m.order_id = o.order_id
