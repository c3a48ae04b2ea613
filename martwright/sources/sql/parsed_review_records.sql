-- uses: csv_fields
WITH screened AS (
    SELECT record_no,
        CASE WHEN len(fields) IS DISTINCT FROM 5 THEN 'malformed'
            WHEN fields[1] = 'review_id' THEN 'header' END AS fault,
        CASE WHEN fault IS NULL THEN fields END AS f
    FROM csv_fields WHERE source_name = 'reviews'
)
SELECT record_no, coalesce(fault, if(f[2] IS NULL, 'no_key', 'ok')) AS status,
    f[1] AS review_id, f[2] AS order_id,
    TRY_CAST(regexp_extract(f[3], '^ *([+-]?\d+) *$', 1) AS INT) AS review_score,
    f[4] AS review_comment_message, f[5] AS review_creation_date
FROM screened
