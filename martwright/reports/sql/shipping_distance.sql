-- uses: star_view
WITH stripped AS (
    SELECT regexp_replace(
            geolocation_zip_code_prefix, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS prefix,
        geolocation_lat AS lat, geolocation_lng AS lng
    FROM raw_geolocation
), points AS (
    SELECT DISTINCT lpad(prefix, 5, '0') AS zip, lat, lng
    FROM stripped
    WHERE prefix SIMILAR TO '\d{1,5}' AND lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180
        AND NOT (lat = 0 AND lng = 0)
), places AS (
    SELECT zip, radians(median(lat)) AS lat, radians(median(lng)) AS lng FROM points GROUP BY zip
), parcels AS (
    SELECT order_id, seller_id, delivery_days,
        if(seller_zip SIMILAR TO '\d{1,5}', lpad(seller_zip, 5, '0'), NULL) AS from_zip,
        if(customer_zip SIMILAR TO '\d{1,5}', lpad(customer_zip, 5, '0'), NULL) AS to_zip,
        count(*) AS item_count, coalesce(sum(freight_value), 0)::DECIMAL(18, 2) AS total_freight
    FROM star_view JOIN dim_sellers USING (seller_id) JOIN dim_customers USING (customer_id)
    GROUP BY ALL
)
SELECT order_id, seller_id,
    2 * 6371 * asin(sqrt(sin((b.lat - a.lat) / 2) ** 2
        + cos(a.lat) * cos(b.lat) * sin((b.lng - a.lng) / 2) ** 2)) AS distance_km,
    item_count, total_freight, delivery_days
FROM parcels LEFT JOIN places a ON a.zip = from_zip LEFT JOIN places b ON b.zip = to_zip
