-- Values are compared as text. Each is wrapped in a list so that unpivoting keeps the nulls.
WITH sources AS (
    FROM (UNPIVOT (SELECT 'orders' AS source_name, [COLUMNS(*)::VARCHAR] FROM raw_orders)
        ON * EXCLUDE (source_name))
    UNION ALL FROM (UNPIVOT (
        SELECT 'order_items' AS source_name, [COLUMNS(*)::VARCHAR] FROM raw_order_items)
        ON * EXCLUDE (source_name))
    UNION ALL FROM (UNPIVOT (
        SELECT 'payments' AS source_name, [COLUMNS(*)::VARCHAR] FROM raw_payments)
        ON * EXCLUDE (source_name))
    UNION ALL FROM (UNPIVOT (
        SELECT 'reviews' AS source_name, [COLUMNS(*)::VARCHAR] FROM raw_reviews)
        ON * EXCLUDE (source_name))
    UNION ALL FROM (UNPIVOT (
        SELECT 'customers' AS source_name, [COLUMNS(*)::VARCHAR] FROM raw_customers)
        ON * EXCLUDE (source_name))
    UNION ALL FROM (UNPIVOT (
        SELECT 'products' AS source_name, [COLUMNS(*)::VARCHAR] FROM raw_products)
        ON * EXCLUDE (source_name))
    UNION ALL FROM (UNPIVOT (
        SELECT 'sellers' AS source_name, [COLUMNS(*)::VARCHAR] FROM raw_sellers)
        ON * EXCLUDE (source_name))
    UNION ALL FROM (UNPIVOT (
        SELECT 'geolocation' AS source_name, [COLUMNS(*)::VARCHAR] FROM raw_geolocation)
        ON * EXCLUDE (source_name))
    UNION ALL FROM (UNPIVOT (
        SELECT 'category_translation' AS source_name, [COLUMNS(*)::VARCHAR]
        FROM raw_category_translation)
        ON * EXCLUDE (source_name))
), cells AS (
    SELECT source_name, name AS column_name,
        CASE WHEN NOT regexp_matches(name, '_(g|cm|lat|lng)$') THEN value[1]
            WHEN value[1] = '-0.0' THEN '0.0'
            WHEN value[1] NOT IN ('nan', '-nan') THEN value[1] END AS cell
    FROM sources
), profiled AS (
    SELECT table_name[5:] AS source_name, column_name FROM information_schema.columns
    WHERE starts_with(table_name, 'raw_') AND table_name != 'raw_csv_records'
        AND column_name NOT IN ('record_no', 'export_date')
)
SELECT source_name, column_name, count(cells.column_name) AS row_count,
    row_count - count(cell) AS null_count, count(DISTINCT cell) AS distinct_count
FROM profiled LEFT JOIN cells USING (source_name, column_name)
GROUP BY source_name, column_name
