-- uses: dim_date, star_view
SELECT 'fact_orders' AS table_name, count(*) AS row_count,
    coalesce(sum(total_revenue), 0)::DECIMAL(18, 2) AS total_revenue
FROM star_view
UNION ALL SELECT 'dim_date', count(*), NULL FROM dim_date
UNION ALL SELECT 'dim_customers', count(*), NULL FROM dim_customers
UNION ALL SELECT 'dim_products', count(*), NULL FROM dim_products
UNION ALL SELECT 'dim_sellers', count(*), NULL FROM dim_sellers
