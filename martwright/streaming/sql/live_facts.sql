-- uses: star_view
WITH item_records AS (
    SELECT order_id, order_item_id, min(record_numbers[3]) AS record_no
    FROM record_combinations GROUP BY ALL
)
SELECT order_id, order_item_id, record_no, customer_id, product_id, seller_id,
    strftime(purchase_date, '%Y%m%d')::INT AS date_key, total_revenue, payment_type, review_score,
    if(delivered_timestamp IS NULL, NULL, delivery_days)::INT AS delivery_days, is_late
FROM star_view JOIN item_records USING (order_id, order_item_id)
