-- uses: record_combinations
WITH cells AS (
    SELECT review_score::DOUBLE AS review_score,
        length(product_category_name_english)::DOUBLE AS product_category,
        delivery_days::DOUBLE AS delivery_days, delivery_delay_days::DOUBLE AS delivery_delay_days,
        length(payment_type)::DOUBLE AS payment_type, product_weight_g, product_length_cm,
        product_height_cm, product_width_cm, product_volume_cm3
    FROM record_combinations WHERE order_status = 'delivered'
), figures AS (
    SELECT {'cells': count(*), 'filled': count(COLUMNS(*)), 'middle': median(COLUMNS(*))} FROM cells
)
SELECT name AS column_name, value.cells AS row_count, value.cells - value.filled AS null_count,
    if(name IN ('review_score', 'product_category', 'delivery_delay_days', 'payment_type'),
        NULL, value.middle) AS median_used
FROM (UNPIVOT figures ON COLUMNS(*))
