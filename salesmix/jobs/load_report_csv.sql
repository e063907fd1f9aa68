-- uses: project_detail, sales_detail, category_summary, category_share_report, export_report_csv
-- The exported report as the dashboard loads it: measures as doubles, tier codes decoded.
SELECT category_name_en,
       CAST(sales_quantity AS DOUBLE) AS sales_quantity, sales_amount, sales_amount_with_freight,
       CAST(order_count AS DOUBLE) AS order_count, CAST(product_count AS DOUBLE) AS product_count,
       quantity_ratio, sales_amount_ratio, CAST(sales_amount_rank AS DOUBLE) AS sales_amount_rank,
       category_type_code,
       CASE category_type_code WHEN 'core' THEN '核心类目' WHEN 'support' THEN '辅助类目' WHEN 'weak' THEN '弱势类目'
            ELSE category_type_code END AS category_type
FROM export_report_csv
