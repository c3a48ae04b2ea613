-- Every product record with its category and volume, NaN read as null.
SELECT record_no, export_date, product_id, product_category_name, product_category_name_english,
    coalesce(product_category_name_english, product_category_name, 'unknown') AS product_category,
    CASE WHEN NOT isnan(COLUMNS('^.*_(g|cm|cm3)$')) THEN COLUMNS('^.*_(g|cm|cm3)$') END AS "\0"
FROM (
    SELECT *, product_length_cm * product_height_cm * product_width_cm AS product_volume_cm3
    FROM raw_products LEFT JOIN raw_category_translation USING (product_category_name)
)
