-- uses: project_detail, sales_detail, category_summary, category_share_report
-- Nine-column table view in rank order.
SELECT sales_amount_rank, category_name_en, category_type, sales_quantity, quantity_ratio, sales_amount,
       sales_amount_ratio, order_count, product_count
FROM category_share_report ORDER BY sales_amount_rank
