-- uses: sales_detail
-- Products that bring in 80 percent of each category's revenue, and the one with the most.
WITH products AS (
    SELECT category_name_en, product_id, sum(CAST(price AS DECIMAL(38,12))) AS revenue FROM sales_detail GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER by_revenue AS place, sum(revenue) OVER by_revenue AS running, sum(revenue) OVER (PARTITION BY category_name_en) AS total
    FROM products WINDOW by_revenue AS (PARTITION BY category_name_en ORDER BY revenue DESC, product_id ROWS UNBOUNDED PRECEDING)
)
SELECT category_name_en, count(*) AS product_count,
    min(place) FILTER (total > 0 AND running * 5 >= total * 4) AS core_products,
    min(product_id) FILTER (place = 1) AS top_product_id,
    min(100 * CAST(revenue AS DOUBLE) / CAST(total AS DOUBLE)) FILTER (place = 1 AND total > 0) AS top_product_ratio
FROM ranked GROUP BY category_name_en
