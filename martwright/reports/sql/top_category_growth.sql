-- uses: category_qoq_growth
SELECT *, (row_number() OVER (ORDER BY qoq_growth_pct DESC, product_category, year, quarter))::INT
    AS position
FROM category_qoq_growth WHERE qoq_growth_pct IS NOT NULL QUALIFY position <= 20
