-- uses: monthly_revenue, top_categories, fastest_and_slowest_states, review_distribution
-- uses: orders_by_weekday, orders_by_hour, revenue_by_payment, top_repeat_customers
WITH totals (report_name, row_count, revenue) AS (
    SELECT 'monthly_revenue', count(*), sum(total_revenue) FROM monthly_revenue
    UNION ALL SELECT 'category_summary', count(*), sum(total_revenue) FROM category_summary
    UNION ALL SELECT 'top_categories', count(*), sum(total_revenue) FROM top_categories
    UNION ALL SELECT 'delivery_by_state', count(*), sum(total_revenue) FROM delivery_by_state
    UNION ALL SELECT 'fastest_and_slowest_states', count(*), sum(total_revenue)
        FROM fastest_and_slowest_states
    UNION ALL SELECT 'review_distribution', count(*), NULL FROM review_distribution
    UNION ALL SELECT 'review_headline', 1, NULL
    UNION ALL SELECT 'orders_by_weekday', count(*), sum(total_revenue) FROM orders_by_weekday
    UNION ALL SELECT 'orders_by_hour', count(*), sum(total_revenue) FROM orders_by_hour
    UNION ALL SELECT 'revenue_by_payment', count(*), sum(total_revenue) FROM revenue_by_payment
    UNION ALL SELECT 'customer_repeat_rate', 1, NULL
    UNION ALL SELECT 'top_repeat_customers', count(*), NULL FROM top_repeat_customers
)
SELECT report_name, row_count, revenue::DECIMAL(18, 2) AS total_revenue FROM totals
