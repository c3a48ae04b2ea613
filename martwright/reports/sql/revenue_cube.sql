-- uses: star_view
SELECT coalesce(purchase_year, 0) AS purchase_year,
    coalesce(product_category, '(all)') AS product_category,
    coalesce(customer_state, '(all)') AS customer_state,
    coalesce(sum(total_revenue), 0)::DECIMAL(18, 2) AS total_revenue, count(*) AS total_items,
    count(DISTINCT order_id) AS total_orders, count(DISTINCT customer_id) AS total_customers
FROM star_view s
GROUP BY CUBE (s.purchase_year, s.product_category, s.customer_state)
HAVING count(*) > 0
