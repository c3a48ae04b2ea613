-- uses: product_records, cleaned_texts
WITH kept AS (
    SELECT *, round_even(product_volume_cm3 * 100, 0) / 100 AS volume
    FROM product_records
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY record_no) = 1
)
SELECT row_number() OVER (ORDER BY product_id) AS product_key, product_id,
    titled AS product_category,
    coalesce(product_weight_g, median(product_weight_g) OVER ()) AS product_weight_g,
    coalesce(product_length_cm, median(product_length_cm) OVER ()) AS product_length_cm,
    coalesce(product_height_cm, median(product_height_cm) OVER ()) AS product_height_cm,
    coalesce(product_width_cm, median(product_width_cm) OVER ()) AS product_width_cm,
    coalesce(volume, median(volume) OVER ()) AS product_volume_cm3
FROM kept JOIN cleaned_texts ON raw = replace(product_category, '_', ' ')
