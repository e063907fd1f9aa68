-- uses: project_detail, sales_detail, category_summary, category_share_report
-- Revenue share of each top-ten category within the top ten.
WITH top AS (
    SELECT *, CAST(round(CAST(sales_amount AS DECIMAL(38,2)) * 100) AS HUGEINT) AS cents
    FROM category_share_report WHERE sales_amount_rank <= 10
),
t AS (SELECT sum(cents) AS tc FROM top)
SELECT sales_amount_rank, category_name_en, sales_amount,
       CAST(CASE WHEN t.tc <> 0 THEN
           (CASE WHEN (top.cents < 0) <> (t.tc < 0) THEN -1 ELSE 1 END)
           * ((20000 * abs(top.cents) + abs(t.tc)) // (2 * abs(t.tc))) / 100.0 END AS DOUBLE) AS top_share
FROM top, t
ORDER BY sales_amount_rank
