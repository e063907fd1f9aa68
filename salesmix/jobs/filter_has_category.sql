-- uses: join_products
-- Lines whose product has a category that is neither NULL nor ''.
SELECT * FROM join_products
WHERE product_category_name IS NOT NULL AND product_category_name <> ''
