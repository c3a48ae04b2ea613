-- uses: star_view, customer_address_history
WITH orders AS (
    SELECT order_id, customer_id, purchase_date, customer_state AS first_state,
        coalesce(sum(total_revenue), 0)::DECIMAL(18, 2) AS total_revenue
    FROM star_view GROUP BY ALL
), dated AS (
    SELECT *, (SELECT max(version_no) FROM customer_address_history h
        WHERE h.customer_id = o.customer_id AND valid_from <= purchase_date) AS held
    FROM orders o
)
SELECT order_id, d.customer_id, purchase_date, total_revenue, version_no, customer_city,
    customer_state, customer_zip, held IS NULL AS before_history,
    customer_state != first_state AS state_differs
FROM dated d
JOIN customer_address_history h ON h.customer_id = d.customer_id AND version_no = coalesce(held, 1)
