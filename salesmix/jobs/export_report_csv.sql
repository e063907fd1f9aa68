-- uses: project_detail, sales_detail, category_summary, category_share_report
-- The exported report: the first nine report columns and the tier code.
SELECT category_name_en, sales_quantity, sales_amount, sales_amount_with_freight, order_count, product_count,
       quantity_ratio, sales_amount_ratio, sales_amount_rank,
       CASE WHEN sales_amount_rank <= 10 THEN 'core' WHEN sales_amount_rank <= 30 THEN 'support' ELSE 'weak' END
           AS category_type_code
FROM category_share_report ORDER BY sales_amount_rank
