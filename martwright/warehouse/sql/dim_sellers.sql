-- uses: cleaned_addresses
SELECT dense_rank() OVER (ORDER BY id) AS seller_key, id AS seller_id,
    city AS seller_city, state AS seller_state, zip AS seller_zip
FROM cleaned_addresses
WHERE party = 'seller'
QUALIFY record_no = min(record_no) OVER (PARTITION BY id)
