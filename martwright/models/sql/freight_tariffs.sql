-- uses: star_view
WITH weighed AS (
    SELECT seller_state, customer_state, freight_value, product_weight_g / 1000 AS kg
    FROM star_view WHERE freight_value > 0 AND isfinite(product_weight_g) AND product_weight_g > 0
)
SELECT seller_state, customer_state, count(*) AS item_count, avg(freight_value) AS avg_freight,
    if(min(kg) < max(kg), regr_intercept(freight_value, kg), NULL) AS base_fee,
    if(min(kg) < max(kg), regr_slope(freight_value, kg), NULL) AS rate_per_kg
FROM weighed GROUP BY seller_state, customer_state
