-- The customers' scores and segments as they stood at the end of 2017 and of 2018.
-- uses: star_view
WITH metrics AS (
    SELECT as_of, customer_id, customer_state, customer_city,
        max(purchase_date) AS last_order_date,
        (max(max(purchase_date)) OVER (PARTITION BY as_of) - last_order_date + 1)::INT
            AS recency_days,
        count(DISTINCT order_id) AS frequency,
        coalesce(sum(total_revenue), 0)::DECIMAL(18, 2) AS monetary,
        greatest(count(*) OVER (PARTITION BY as_of) - 1, 1) AS span
    FROM star_view JOIN (VALUES (2017), (2018)) AS ends (as_of) ON purchase_year <= as_of
    GROUP BY as_of, customer_id, customer_state, customer_city
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY as_of ORDER BY recency_days) AS r,
        row_number() OVER (PARTITION BY as_of ORDER BY frequency, customer_id) AS f,
        row_number() OVER (PARTITION BY as_of ORDER BY monetary, customer_id) AS m
    FROM metrics
)
SELECT as_of, customer_id, customer_state, customer_city, recency_days, frequency, monetary,
    6 - greatest(1, ceil(5 * (r - 1) / span))::INT AS recency_score,
    greatest(1, ceil(5 * (f - 1) / span))::INT AS frequency_score,
    greatest(1, ceil(5 * (m - 1) / span))::INT AS monetary_score,
    recency_score + frequency_score + monetary_score AS rfm_score,
    CASE WHEN rfm_score >= 13 THEN 'Champion' WHEN rfm_score >= 10 THEN 'Loyal'
        WHEN rfm_score >= 7 THEN 'Potential' WHEN rfm_score >= 5 THEN 'At Risk'
        ELSE 'Lost' END AS customer_segment,
    last_order_date
FROM ranked
