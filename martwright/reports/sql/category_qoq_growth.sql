-- Decimals divide as doubles here, so the growth is rounded in whole numbers of cents.
-- uses: star_view
WITH compared AS (
    SELECT product_category, purchase_year AS year, purchase_quarter AS quarter,
        sum(total_revenue)::DECIMAL(18, 2) AS q_revenue,
        lag(q_revenue) OVER (PARTITION BY product_category ORDER BY year, quarter)
            AS prev_q_revenue,
        ((q_revenue - prev_q_revenue) * 100)::HUGEINT AS change,
        nullif(prev_q_revenue * 100, 0)::HUGEINT AS base
    FROM star_view GROUP BY product_category, year, quarter
)
SELECT * EXCLUDE (change, base),
    sign(change * base) * ((20000 * abs(change) + abs(base)) // (2 * abs(base))) / 100
        AS qoq_growth_pct
FROM compared
