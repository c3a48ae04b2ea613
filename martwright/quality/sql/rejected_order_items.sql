-- uses: star_view
WITH rejected AS (
    SELECT * FROM raw_order_items ANTI JOIN star_view USING (order_id, order_item_id)
    QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY record_no) = 1
), with_product AS (
    FROM raw_order_items SEMI JOIN raw_products USING (product_id)
), delivered AS (
    FROM raw_orders WHERE order_status = 'delivered'
)
SELECT order_id, order_item_id, CASE
        WHEN order_id NOT IN (SELECT order_id FROM raw_orders) THEN 'no_order'
        WHEN order_id NOT IN (SELECT order_id FROM delivered) THEN 'not_delivered'
        WHEN order_id NOT IN (
            SELECT order_id FROM delivered SEMI JOIN raw_customers USING (customer_id))
            THEN 'no_customer'
        WHEN NOT EXISTS (FROM with_product w
            WHERE w.order_id = r.order_id AND w.order_item_id = r.order_item_id) THEN 'no_product'
        WHEN m.order_status IS NULL THEN 'no_seller'
        WHEN m.purchase_date IS NULL THEN 'bad_purchase_time'
        ELSE 'outside_calendar' END AS reason,
    record_no, (r.price + r.freight_value)::DECIMAL(13, 2) AS lost_revenue
FROM rejected r LEFT JOIN master_clean m USING (order_id, order_item_id)
