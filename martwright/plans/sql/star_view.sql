-- The star view without order_item_key, whose values no rule fixes.
-- uses: master_clean, dim_customers, dim_products, dim_sellers
SELECT order_id, order_item_id, order_status, payment_type,
    coalesce(payment_installments, 0) AS payment_installments, price, freight_value,
    (price + freight_value)::DECIMAL(13, 2) AS total_revenue, payment_value, review_score,
    delivery_days, delivery_delay_days, is_late = 1 AS is_late,
    order_purchase_timestamp AS purchase_timestamp,
    order_delivered_customer_date AS delivered_timestamp,
    customer_id, c.customer_city, c.customer_state,
    product_id, p.product_category, p.product_weight_g, p.product_volume_cm3,
    seller_id, s.seller_city, s.seller_state,
    purchase_date, purchase_year, purchase_month, monthname(purchase_date) AS month_name,
    purchase_quarter, purchase_weekday, isodow(purchase_date) >= 6 AS is_weekend
FROM master_clean
JOIN dim_customers c USING (customer_id)
JOIN dim_products p USING (product_id)
JOIN dim_sellers s USING (seller_id)
WHERE purchase_year BETWEEN 2016 AND 2018
