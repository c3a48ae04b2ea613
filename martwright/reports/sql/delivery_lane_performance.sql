-- uses: timed_shipments
SELECT seller_state, customer_state, count(*) AS shipments, avg(delivery_days) AS avg_days,
    list_sort(list(delivery_days))[(count(*) + 1) // 2]::INT AS p50_days,
    list_sort(list(delivery_days))[(count(*) * 9 + 9) // 10]::INT AS p90_days,
    count(*) FILTER (is_late) / count(*) * 100 AS late_pct
FROM timed_shipments GROUP BY seller_state, customer_state
