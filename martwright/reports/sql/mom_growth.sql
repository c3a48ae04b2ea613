-- Decimals divide as doubles here, so the growth is rounded in whole numbers of cents.
-- uses: running_totals
WITH compared AS (
    SELECT *, lag(monthly_revenue) OVER (ORDER BY year, month) AS prev_month_revenue,
        lag(monthly_orders) OVER (ORDER BY year, month) AS prev_month_orders,
        ((monthly_revenue - prev_month_revenue) * 100)::HUGEINT AS change,
        nullif(prev_month_revenue * 100, 0)::HUGEINT AS base
    FROM running_totals
)
SELECT year, month, month_name, monthly_revenue, prev_month_revenue,
    sign(change * base) * ((20000 * abs(change) + abs(base)) // (2 * abs(base))) / 100
        AS mom_growth_pct,
    monthly_orders, prev_month_orders
FROM compared
