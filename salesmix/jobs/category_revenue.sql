-- uses: project_detail, sales_detail, category_summary
-- Rounded revenue sums per category.
SELECT category_name_en, sales_amount, sales_amount_with_freight FROM category_summary
