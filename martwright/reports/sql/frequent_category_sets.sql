-- Each step extends the occurrences of the frequent sets by one later category.
-- uses: star_view
WITH RECURSIVE contents AS (
    SELECT DISTINCT order_id, product_category AS category,
        count(DISTINCT order_id) OVER () AS all_orders
    FROM star_view
), occurrences AS (
    SELECT order_id, category, category AS categories, 1 AS set_size, all_orders,
        count(*) OVER (PARTITION BY category) AS order_count
    FROM contents
    UNION ALL
    SELECT o.order_id, c.category, o.categories || '_' || c.category, set_size + 1, o.all_orders,
        count(*) OVER (PARTITION BY o.categories, c.category)
    FROM occurrences o JOIN contents c ON c.order_id = o.order_id AND c.category > o.category
    WHERE order_count >= 5 AND order_count * 1000 >= o.all_orders
)
SELECT DISTINCT categories, set_size, order_count, order_count / all_orders AS support
FROM occurrences WHERE order_count >= 5 AND order_count * 1000 >= all_orders
