-- Every customer and seller record with its cleaned address.
-- uses: cleaned_texts
WITH records (party, id, record_no, export_date, city, state, zip) AS (
    SELECT 'customer', customer_id, record_no, export_date,
        customer_city, customer_state, customer_zip_code_prefix
    FROM raw_customers
    UNION
    SELECT 'seller', seller_id, record_no, export_date,
        seller_city, seller_state, seller_zip_code_prefix
    FROM raw_sellers
)
SELECT party, id, record_no, export_date, coalesce(c.titled, 'unknown') AS city,
    coalesce(upper(s.stripped), 'unknown') AS state, z.stripped AS zip
FROM records
LEFT JOIN cleaned_texts c ON c.raw = records.city
LEFT JOIN cleaned_texts s ON s.raw = records.state
LEFT JOIN cleaned_texts z ON z.raw = records.zip
