-- uses: project_detail, sales_detail, category_summary, category_share_report
-- Tier code of each category by rank.
SELECT category_name_en, sales_amount_rank,
       CASE WHEN sales_amount_rank <= 10 THEN 'core' WHEN sales_amount_rank <= 30 THEN 'support' ELSE 'weak' END
           AS category_type_code
FROM category_share_report
