-- uses: csv_fields
WITH screened AS (
    SELECT record_no,
        CASE WHEN len(fields) IS DISTINCT FROM 6 THEN 'malformed'
            WHEN fields[1] = 'order_id' THEN 'header' END AS fault,
        CASE WHEN fault IS NULL THEN fields END AS f
    FROM csv_fields WHERE source_name = 'order_items'
), typed AS (
    SELECT record_no, fault, f[1] AS order_id,
        TRY_CAST(regexp_extract(f[2], '^ *([+-]?\d+) *$', 1) AS BIGINT) AS order_item_id,
        f[3] AS product_id, f[4] AS seller_id,
        TRY_CAST(regexp_extract(f[5], '^ *([+-]?\d+(\.\d+)?) *$', 1) AS DECIMAL(12, 2)) AS price,
        TRY_CAST(regexp_extract(f[6], '^ *([+-]?\d+(\.\d+)?) *$', 1) AS DECIMAL(12, 2))
            AS freight_value
    FROM screened
)
SELECT record_no,
    coalesce(fault, if(order_id IS NULL OR order_item_id IS NULL, 'no_key', 'ok')) AS status,
    * EXCLUDE (record_no, fault)
FROM typed
