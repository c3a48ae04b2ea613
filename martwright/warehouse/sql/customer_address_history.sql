-- uses: cleaned_addresses
WITH openings AS (
    SELECT * FROM cleaned_addresses
    WHERE party = 'customer'
    QUALIFY [city, state, zip] IS DISTINCT FROM
        lag([city, state, zip]) OVER (PARTITION BY id ORDER BY export_date, record_no)
)
SELECT id AS customer_id, (row_number() OVER arrival)::INT AS version_no, city AS customer_city,
    state AS customer_state, zip AS customer_zip, export_date AS valid_from,
    lead(export_date) OVER arrival AS valid_to, valid_to IS NULL AS is_current
FROM openings
WINDOW arrival AS (PARTITION BY id ORDER BY export_date, record_no)
