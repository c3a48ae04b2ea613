-- uses: star_view
WITH windows AS (
    SELECT product_category, purchase_year AS year, purchase_month AS month,
        sum(total_revenue)::DECIMAL(18, 2) AS monthly_revenue,
        count(DISTINCT order_id) AS monthly_orders,
        (sum(monthly_revenue) OVER recent * 100)::HUGEINT AS cents,
        count(monthly_revenue) OVER recent AS priced_months,
        sum(monthly_orders) OVER recent AS orders, count(*) OVER recent AS all_months
    FROM star_view GROUP BY product_category, year, month
    WINDOW recent AS (PARTITION BY product_category ORDER BY year, month ROWS 2 PRECEDING)
)
SELECT product_category, year, month, monthly_revenue,
    ((sign(cents) * ((2 * abs(cents) + priced_months) // (2 * priced_months)))::BIGINT * 0.01)
        ::DECIMAL(18, 2) AS rolling_3m_avg_revenue,
    monthly_orders, ((20 * orders + all_months) // (2 * all_months)) / 10 AS rolling_3m_avg_orders
FROM windows
