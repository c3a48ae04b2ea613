-- uses: gold_customer_segments
WITH recent AS (
    SELECT customer_id, sum(total_revenue) AS revenue
    FROM star_view WHERE purchase_year >= 2018 GROUP BY ALL
)
SELECT coalesce(earlier.customer_segment, 'New') AS from_segment,
    later.customer_segment AS to_segment, count(*) AS customer_count,
    coalesce(sum(revenue), 0)::DECIMAL(18, 2) AS revenue_since,
    count(*) / sum(count(*)) OVER (PARTITION BY from_segment) * 100 AS share_pct
FROM gold_customer_segments later
LEFT JOIN (FROM yearly_segments WHERE as_of = 2017) earlier USING (customer_id)
LEFT JOIN recent USING (customer_id)
GROUP BY from_segment, to_segment
