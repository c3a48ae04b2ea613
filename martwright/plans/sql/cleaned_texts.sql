-- Every address part and category, stripped and in title case, worked out letter by letter.
-- uses: product_records
WITH texts AS (
    SELECT unnest([customer_city, customer_state, customer_zip_code_prefix]) AS raw
    FROM raw_customers
    UNION SELECT unnest([seller_city, seller_state, seller_zip_code_prefix]) FROM raw_sellers
    UNION SELECT replace(product_category, '_', ' ') FROM product_records
), stripped_texts AS (
    SELECT raw, regexp_replace(raw, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS stripped
    FROM texts
)
SELECT raw, stripped,
    array_to_string(list_transform(range(1, length(stripped) + 1), lambda i: CASE
        WHEN NOT regexp_matches(stripped[i], '\pL') THEN stripped[i]
        WHEN i > 1 AND regexp_matches(stripped[i - 1], '\pL') THEN lower(stripped[i])
        ELSE upper(stripped[i]) END), '') AS titled
FROM stripped_texts
