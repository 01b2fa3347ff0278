-- Rows whose reference points to no parent row.
SELECT 'shop_orders' AS child_table, 'customer_id' AS child_column, 'shop_customers' AS parent_table, COUNT(*) AS orphan_rows,
       COUNT(DISTINCT customer_id) AS orphan_values
FROM shop_orders WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM shop_customers WHERE customer_id IS NOT NULL)
UNION ALL
SELECT 'shop_order_items' AS child_table, 'order_id' AS child_column, 'shop_orders' AS parent_table, COUNT(*) AS orphan_rows,
       COUNT(DISTINCT order_id) AS orphan_values
FROM shop_order_items WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
UNION ALL
SELECT 'shop_order_items' AS child_table, 'product_id' AS child_column, 'shop_products' AS parent_table, COUNT(*) AS orphan_rows,
       COUNT(DISTINCT product_id) AS orphan_values
FROM shop_order_items WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM shop_products WHERE product_id IS NOT NULL)
