-- uses: filter_has_price
-- Priced lines with one unit and the price as revenue.
SELECT order_id, order_item_id, price, 1 AS quantity, price AS sales_amount FROM filter_has_price
