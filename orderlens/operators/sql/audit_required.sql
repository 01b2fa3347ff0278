-- Null rows per required column.
SELECT 'shop_customers' AS table_name, 'customer_id' AS column_name, COUNT(*) FILTER (WHERE customer_id IS NULL) AS null_rows FROM shop_customers
UNION ALL
SELECT 'shop_customers' AS table_name, 'customer_name' AS column_name, COUNT(*) FILTER (WHERE customer_name IS NULL) AS null_rows FROM shop_customers
UNION ALL
SELECT 'shop_customers' AS table_name, 'email' AS column_name, COUNT(*) FILTER (WHERE email IS NULL) AS null_rows FROM shop_customers
UNION ALL
SELECT 'shop_customers' AS table_name, 'registration_date' AS column_name, COUNT(*) FILTER (WHERE registration_date IS NULL) AS null_rows FROM shop_customers
UNION ALL
SELECT 'shop_products' AS table_name, 'product_id' AS column_name, COUNT(*) FILTER (WHERE product_id IS NULL) AS null_rows FROM shop_products
UNION ALL
SELECT 'shop_products' AS table_name, 'product_name' AS column_name, COUNT(*) FILTER (WHERE product_name IS NULL) AS null_rows FROM shop_products
UNION ALL
SELECT 'shop_products' AS table_name, 'category' AS column_name, COUNT(*) FILTER (WHERE category IS NULL) AS null_rows FROM shop_products
UNION ALL
SELECT 'shop_products' AS table_name, 'unit_price' AS column_name, COUNT(*) FILTER (WHERE unit_price IS NULL) AS null_rows FROM shop_products
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_id' AS column_name, COUNT(*) FILTER (WHERE order_id IS NULL) AS null_rows FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'customer_id' AS column_name, COUNT(*) FILTER (WHERE customer_id IS NULL) AS null_rows FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_date' AS column_name, COUNT(*) FILTER (WHERE order_date IS NULL) AS null_rows FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'status' AS column_name, COUNT(*) FILTER (WHERE status IS NULL) AS null_rows FROM shop_orders
UNION ALL
SELECT 'shop_order_items' AS table_name, 'item_id' AS column_name, COUNT(*) FILTER (WHERE item_id IS NULL) AS null_rows FROM shop_order_items
UNION ALL
SELECT 'shop_order_items' AS table_name, 'order_id' AS column_name, COUNT(*) FILTER (WHERE order_id IS NULL) AS null_rows FROM shop_order_items
UNION ALL
SELECT 'shop_order_items' AS table_name, 'product_id' AS column_name, COUNT(*) FILTER (WHERE product_id IS NULL) AS null_rows FROM shop_order_items
UNION ALL
SELECT 'shop_order_items' AS table_name, 'quantity' AS column_name, COUNT(*) FILTER (WHERE quantity IS NULL) AS null_rows FROM shop_order_items
