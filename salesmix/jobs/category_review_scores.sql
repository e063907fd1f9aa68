-- uses: project_detail, sales_detail
-- Reviewed orders, reviews (distinct order, review, score with a score of 1-5) and exact average score per category.
WITH oc AS (SELECT DISTINCT category_name_en, order_id FROM sales_detail),
r AS (
    SELECT DISTINCT order_id, review_id, score FROM (
        SELECT order_id, review_id,
               CASE WHEN regexp_full_match(n, '[+-]?[0-9]+') THEN TRY_CAST(n AS INTEGER) END AS score
        FROM (SELECT *, regexp_replace(review_score, '^\s+|\s+$', '', 'g') AS n FROM ods_order_reviews)
    ) WHERE score BETWEEN 1 AND 5
),
g AS (
    SELECT oc.category_name_en, count(DISTINCT oc.order_id) AS reviewed_orders, count(*) AS reviews,
           CAST(sum(r.score) AS HUGEINT) AS s, CAST(sum(CASE WHEN r.score <= 2 THEN 1 ELSE 0 END) AS HUGEINT) AS low
    FROM oc JOIN r ON oc.order_id = r.order_id
    GROUP BY oc.category_name_en
)
SELECT category_name_en, CAST(reviewed_orders AS BIGINT) AS reviewed_orders, CAST(reviews AS BIGINT) AS reviews,
       CAST(((200 * s + reviews) // (2 * reviews)) / 100.0 AS DOUBLE) AS avg_score,
       CAST(((20000 * low + reviews) // (2 * reviews)) / 100.0 AS DOUBLE) AS low_score_share
FROM g
