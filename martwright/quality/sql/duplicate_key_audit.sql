WITH keys (source_name, copies, records, variants) AS (
    SELECT 'orders', count(*), count(DISTINCT record_no), count(DISTINCT (customer_id, order_status,
        order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
        order_delivered_customer_date, order_estimated_delivery_date))
    FROM raw_orders GROUP BY order_id
    UNION ALL
    SELECT 'order_items', count(*), count(DISTINCT record_no),
        count(DISTINCT (product_id, seller_id, shipping_limit_date, price, freight_value))
    FROM raw_order_items GROUP BY order_id, order_item_id
    UNION ALL
    SELECT 'payments', count(*), count(DISTINCT record_no),
        count(DISTINCT (payment_type, payment_installments, payment_value))
    FROM raw_payments GROUP BY order_id, payment_sequential
    UNION ALL
    SELECT 'reviews', count(*), count(DISTINCT record_no),
        count(DISTINCT (review_score, review_comment_message, review_creation_date))
    FROM raw_reviews GROUP BY review_id, order_id
    UNION ALL
    SELECT 'customers', count(*), count(DISTINCT record_no), count(DISTINCT (customer_unique_id,
        customer_zip_code_prefix, customer_city, customer_state))
    FROM raw_customers GROUP BY customer_id
    UNION ALL
    SELECT 'products', count(*), count(DISTINCT record_no), count(DISTINCT (product_category_name,
        product_weight_g, product_length_cm, product_height_cm, product_width_cm))
    FROM raw_products GROUP BY product_id
    UNION ALL
    SELECT 'sellers', count(*), count(DISTINCT record_no),
        count(DISTINCT (seller_zip_code_prefix, seller_city, seller_state))
    FROM raw_sellers GROUP BY seller_id
)
SELECT source_name, coalesce(sum(copies), 0)::BIGINT AS row_count, count(copies) AS key_count,
    coalesce(sum(copies - records), 0)::BIGINT AS exact_repeats,
    count(*) FILTER (copies > 1) AS repeated_keys,
    count(*) FILTER (variants > 1) AS conflicting_keys, coalesce(max(copies), 0) AS max_rows_per_key
FROM unnest(['orders', 'order_items', 'payments', 'reviews', 'customers', 'products', 'sellers'])
    AS sources (source_name)
LEFT JOIN keys USING (source_name)
GROUP BY source_name
