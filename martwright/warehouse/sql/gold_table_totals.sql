-- uses: gold_monthly_revenue, gold_category_performance
-- uses: gold_seller_performance, gold_customer_segments
WITH totals (table_name, row_count, revenue) AS (
    SELECT 'gold_monthly_revenue', count(*), sum(total_revenue) FROM gold_monthly_revenue
    UNION ALL
    SELECT 'gold_category_performance', count(*), sum(total_revenue) FROM gold_category_performance
    UNION ALL
    SELECT 'gold_seller_performance', count(*), sum(total_revenue) FROM gold_seller_performance
    UNION ALL
    SELECT 'gold_customer_segments', count(*), sum(monetary) FROM gold_customer_segments
)
SELECT table_name, row_count, coalesce(revenue, 0)::DECIMAL(18, 2) AS total_revenue FROM totals
