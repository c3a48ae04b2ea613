-- uses: master_clean
WITH first_usable AS (
    SELECT order_id, order_item_id,
        CASE WHEN shipping_limit_date >= '0001' AND regexp_full_match(
            shipping_limit_date, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
        THEN TRY_CAST(shipping_limit_date AS TIMESTAMP) END AS deadline
    FROM raw_order_items SEMI JOIN raw_products USING (product_id)
    SEMI JOIN raw_sellers USING (seller_id)
    QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY record_no) = 1
), parcels AS (
    SELECT seller_id, is_late = 1 AS is_late,
        date_diff('second', min(deadline), order_delivered_carrier_date) / 3600 AS hours_over
    FROM master_clean JOIN first_usable USING (order_id, order_item_id)
    WHERE purchase_year BETWEEN 2016 AND 2018
    GROUP BY seller_id, order_id, is_late, order_delivered_carrier_date
)
SELECT seller_id, count(*) AS shipments, count(hours_over) AS measured_shipments,
    count(*) FILTER (hours_over > 0) AS missed_shipments,
    missed_shipments / nullif(measured_shipments, 0) * 100 AS missed_pct,
    avg(hours_over) FILTER (hours_over > 0) AS avg_hours_over,
    count(*) FILTER (is_late AND hours_over > 0) AS late_after_missed,
    count(*) FILTER (is_late AND hours_over <= 0) AS late_after_met,
    count(*) FILTER (is_late AND hours_over IS NULL) AS late_unmeasured
FROM parcels GROUP BY seller_id
