-- uses: category_rank_by_month, running_totals, mom_growth, customer_quartiles
-- uses: category_rolling_avg, seller_rank_in_state, top_category_growth
WITH totals (report_name, row_count, revenue) AS (
    SELECT 'category_rank_by_month', count(*), sum(monthly_revenue) FROM category_rank_by_month
    UNION ALL SELECT 'running_totals', count(*), sum(monthly_revenue) FROM running_totals
    UNION ALL SELECT 'mom_growth', count(*), sum(monthly_revenue) FROM mom_growth
    UNION ALL SELECT 'customer_quartiles', count(*), sum(total_spent) FROM customer_quartiles
    UNION ALL SELECT 'category_rolling_avg', count(*), sum(monthly_revenue)
        FROM category_rolling_avg
    UNION ALL SELECT 'seller_rank_in_state', count(*), sum(total_revenue) FROM seller_rank_in_state
    UNION ALL SELECT 'top_category_growth', count(*), sum(q_revenue) FROM top_category_growth
)
SELECT report_name, row_count, revenue::DECIMAL(18, 2) AS total_revenue FROM totals
