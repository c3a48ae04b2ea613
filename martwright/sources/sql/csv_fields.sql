-- Every raw CSV record's field values; null if its quoting is broken.
WITH records AS (
    SELECT record_no, source_name, regexp_replace(record_text, '^\x{FEFF}', '') || ',' AS text
    FROM raw_csv_records
), unquoted AS (
    SELECT record_no, source_name,
        CASE WHEN regexp_full_match(text, '(("([^"]|"")*"|[^",\r\n]*),)+') THEN list_transform(
            regexp_extract_all(text, '("(?:[^"]|"")*"|[^",]*),', 1),
            lambda f: if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)) END AS texts
    FROM records
)
SELECT record_no, source_name, list_transform(
    texts, lambda f: if(f IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'null'), NULL, f)) AS fields
FROM unquoted
