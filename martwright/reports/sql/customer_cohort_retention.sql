-- uses: star_view
WITH persons AS (
    SELECT customer_id,
        [customer_unique_id, if(customer_unique_id IS NULL, customer_id, NULL)] AS person
    FROM raw_customers
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY record_no) = 1
), purchases AS (
    SELECT person, total_revenue,
        date_trunc('month', min(purchase_date) OVER (PARTITION BY person))::DATE AS cohort_month,
        date_diff('month', cohort_month, purchase_date)::INT AS months_since
    FROM star_view JOIN persons USING (customer_id)
), sizes AS (
    SELECT cohort_month, count(DISTINCT person) AS cohort_size FROM purchases GROUP BY ALL
)
SELECT cohort_month, months_since, cohort_size, count(DISTINCT person) AS active_customers,
    active_customers / cohort_size * 100 AS retention_pct,
    coalesce(sum(total_revenue), 0)::DECIMAL(18, 2) AS total_revenue
FROM purchases JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
