-- One row per order and seller with a known delivery time.
-- uses: star_view
SELECT DISTINCT order_id, seller_id, seller_state, customer_state, delivery_days, is_late
FROM star_view WHERE delivered_timestamp IS NOT NULL
