-- uses: cleaned_addresses
SELECT dense_rank() OVER (ORDER BY id) AS customer_key, id AS customer_id,
    city AS customer_city, state AS customer_state, zip AS customer_zip
FROM cleaned_addresses
WHERE party = 'customer'
QUALIFY record_no = min(record_no) OVER (PARTITION BY id)
