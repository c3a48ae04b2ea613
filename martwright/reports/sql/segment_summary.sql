-- uses: gold_customer_segments
SELECT customer_segment, count(*) AS customer_count,
    sum(monetary)::DOUBLE / count(*) AS avg_monetary
FROM gold_customer_segments GROUP BY ALL
