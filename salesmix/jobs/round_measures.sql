-- uses: project_detail, sales_detail, category_summary, category_share_report
-- Rounded sums and percentages of each category.
SELECT category_name_en, sales_amount, sales_amount_with_freight, quantity_ratio, sales_amount_ratio FROM category_share_report
