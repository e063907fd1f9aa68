-- uses: project_detail, sales_detail
-- Pairs of categories held by the same order, and how much more often than by chance.
WITH held AS (SELECT DISTINCT category_name_en AS c, order_id FROM sales_detail),
single AS (SELECT c, count(*) AS n FROM held GROUP BY c),
pairs AS (
    SELECT a.c AS category_a, b.c AS category_b, count(*) AS pair_orders
    FROM held a JOIN held b ON a.order_id = b.order_id AND a.c < b.c GROUP BY 1, 2
)
SELECT category_a, category_b, pair_orders, x.n AS orders_a, y.n AS orders_b,
    CAST(pair_orders AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM held) / (CAST(x.n AS DOUBLE) * y.n) AS lift
FROM pairs JOIN single x ON x.c = category_a JOIN single y ON y.c = category_b
