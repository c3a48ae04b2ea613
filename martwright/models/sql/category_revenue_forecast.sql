-- uses: star_view
WITH sold AS (
    SELECT product_category, purchase_year * 12 + purchase_month - 1 AS month_no,
        sum(total_revenue)::DOUBLE AS revenue
    FROM star_view GROUP BY ALL
), months AS (
    SELECT product_category,
        unnest(generate_series(min(month_no), (SELECT max(month_no) FROM sold))) AS month_no
    FROM sold GROUP BY product_category
), trends AS (
    SELECT product_category, count(*)::INT AS history_months, avg(month_no) AS middle,
        avg(coalesce(revenue, 0)) AS level,
        if(count(*) > 1, regr_slope(coalesce(revenue, 0), month_no), 0) AS slope,
        max(month_no) + unnest([1, 2, 3]) AS target
    FROM months LEFT JOIN sold USING (product_category, month_no) GROUP BY product_category
)
SELECT product_category, make_date(target // 12, target % 12 + 1, 1) AS forecast_month,
    history_months, greatest(0, level + slope * (target - middle)) AS forecast_revenue
FROM trends
