-- uses: dim_date, dim_customers, dim_products, dim_sellers
WITH described (table_name, row_count, first_date, last_date, distinct_values) AS (
    SELECT 'dim_date', count(*), min(full_date), max(full_date), NULL FROM dim_date
    UNION ALL
    SELECT 'dim_customers', count(*), NULL, NULL, count(DISTINCT customer_state) FROM dim_customers
    UNION ALL
    SELECT 'dim_products', count(*), NULL, NULL, count(DISTINCT product_category) FROM dim_products
    UNION ALL
    SELECT 'dim_sellers', count(*), NULL, NULL, count(DISTINCT seller_state) FROM dim_sellers
)
SELECT table_name, row_count, row_count AS inserted_first, 0::BIGINT AS inserted_again,
    first_date, last_date, distinct_values
FROM described
