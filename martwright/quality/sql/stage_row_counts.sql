-- uses: star_view
WITH sizes AS (
    SELECT (SELECT count(*) FROM raw_orders) AS records, count(*) AS combined,
        count(*) FILTER (order_status = 'delivered') AS delivered,
        (SELECT count(*) FROM master_clean) AS master, (SELECT count(*) FROM star_view) AS facts
    FROM record_combinations
)
SELECT unnest(['combine', 'delivered_filter', 'item_dedup', 'customer_key', 'product_key',
        'seller_key', 'date_key']) AS stage,
    unnest([records, combined, delivered, master, master, master, master]) AS rows_before,
    unnest([combined, delivered, master, master, master, master, facts]) AS rows_after
FROM sizes
UNION ALL SELECT 'customer_dedup', count(*), count(DISTINCT customer_id) FROM raw_customers
UNION ALL SELECT 'product_dedup', count(*), count(DISTINCT product_id) FROM raw_products
UNION ALL SELECT 'seller_dedup', count(*), count(DISTINCT seller_id) FROM raw_sellers
