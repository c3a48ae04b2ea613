-- Every order record, repeats included, with parsed times and whole-day measures.
WITH parsed AS (
    SELECT record_no, export_date, order_id, customer_id, order_status,
        CASE WHEN regexp_full_match(COLUMNS('^order_.*_(timestamp|at|date)$'),
                '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            AND COLUMNS('^order_.*_(timestamp|at|date)$') >= '0001'
        THEN TRY_CAST(COLUMNS('^order_.*_(timestamp|at|date)$') AS TIMESTAMP) END AS "\0"
    FROM raw_orders
)
SELECT *,
    floor(date_diff('second', order_purchase_timestamp, order_delivered_customer_date)
        / 86400)::INT AS delivery_days,
    floor(date_diff('second', order_estimated_delivery_date, order_delivered_customer_date)
        / 86400)::INT AS delivery_delay_days,
    coalesce(delivery_delay_days > 0, false)::INT AS is_late,
    order_purchase_timestamp::DATE AS purchase_date,
    year(purchase_date)::INT AS purchase_year,
    month(purchase_date)::INT AS purchase_month,
    quarter(purchase_date)::INT AS purchase_quarter,
    dayname(purchase_date) AS purchase_weekday
FROM parsed
