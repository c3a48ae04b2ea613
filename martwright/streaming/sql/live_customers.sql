-- The streamed customer dimension without its key, which depends on the order of arrival.
-- uses: dim_customers
SELECT d.* EXCLUDE (customer_key), min(record_no) AS record_no
FROM dim_customers d JOIN raw_customers USING (customer_id) GROUP BY ALL
