-- The facts without order_item_key, whose values no rule fixes.
-- uses: star_view
SELECT order_id, order_item_id, customer_key, product_key, seller_key,
    strftime(purchase_date, '%Y%m%d')::INT AS date_key, order_status, payment_type,
    payment_installments, price, freight_value, total_revenue, payment_value, review_score,
    delivery_days, delivery_delay_days, is_late, purchase_timestamp, delivered_timestamp
FROM star_view
JOIN dim_customers USING (customer_id)
JOIN dim_products USING (product_id)
JOIN dim_sellers USING (seller_id)
