-- uses: project_detail, sales_detail, category_summary
-- Lines per category.
SELECT category_name_en, sales_quantity FROM category_summary
