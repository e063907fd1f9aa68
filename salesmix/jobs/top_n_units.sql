-- uses: project_detail, sales_detail, category_summary, category_share_report
-- Units of the top ten by revenue, numbered by ascending units.
SELECT CAST(row_number() OVER (ORDER BY sales_quantity, sales_amount_rank) AS INTEGER) AS position,
       category_name_en, sales_quantity, sales_amount_rank
FROM category_share_report WHERE sales_amount_rank <= 10
ORDER BY position
