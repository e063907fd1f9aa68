-- uses: project_detail, sales_detail, monthly_category_share
-- Each category's monthly revenue share beside its share in the previous calendar month, with the change.
WITH m AS (
    SELECT category_name_en, order_month, sales_amount_ratio FROM monthly_category_share WHERE order_month IS NOT NULL
)
SELECT cur.category_name_en, cur.order_month, cur.sales_amount_ratio, prev.sales_amount_ratio AS previous_ratio,
       CAST(CAST(cur.sales_amount_ratio AS DECIMAL(10,2)) - CAST(prev.sales_amount_ratio AS DECIMAL(10,2)) AS DOUBLE)
           AS ratio_change
FROM m cur
LEFT JOIN m prev
  ON prev.category_name_en = cur.category_name_en
 AND prev.order_month = strftime(CAST(cur.order_month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
