-- All source-constraint violations in one table.
WITH r AS (
SELECT 'shop_customers' AS table_name, 'customer_id' AS column_name, 'unique' AS rule, COUNT(customer_id) - COUNT(DISTINCT customer_id) AS violations FROM shop_customers
UNION ALL
SELECT 'shop_customers' AS table_name, 'email' AS column_name, 'unique' AS rule, COUNT(email) - COUNT(DISTINCT email) AS violations FROM shop_customers
UNION ALL
SELECT 'shop_products' AS table_name, 'product_id' AS column_name, 'unique' AS rule, COUNT(product_id) - COUNT(DISTINCT product_id) AS violations FROM shop_products
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_id' AS column_name, 'unique' AS rule, COUNT(order_id) - COUNT(DISTINCT order_id) AS violations FROM shop_orders
UNION ALL
SELECT 'shop_order_items' AS table_name, 'item_id' AS column_name, 'unique' AS rule, COUNT(item_id) - COUNT(DISTINCT item_id) AS violations FROM shop_order_items
UNION ALL
SELECT 'shop_customers', 'customer_id', 'not_null', COUNT(*) FILTER (WHERE customer_id IS NULL) FROM shop_customers
UNION ALL
SELECT 'shop_customers', 'customer_name', 'not_null', COUNT(*) FILTER (WHERE customer_name IS NULL) FROM shop_customers
UNION ALL
SELECT 'shop_customers', 'email', 'not_null', COUNT(*) FILTER (WHERE email IS NULL) FROM shop_customers
UNION ALL
SELECT 'shop_customers', 'registration_date', 'not_null', COUNT(*) FILTER (WHERE registration_date IS NULL) FROM shop_customers
UNION ALL
SELECT 'shop_products', 'product_id', 'not_null', COUNT(*) FILTER (WHERE product_id IS NULL) FROM shop_products
UNION ALL
SELECT 'shop_products', 'product_name', 'not_null', COUNT(*) FILTER (WHERE product_name IS NULL) FROM shop_products
UNION ALL
SELECT 'shop_products', 'category', 'not_null', COUNT(*) FILTER (WHERE category IS NULL) FROM shop_products
UNION ALL
SELECT 'shop_products', 'unit_price', 'not_null', COUNT(*) FILTER (WHERE unit_price IS NULL) FROM shop_products
UNION ALL
SELECT 'shop_orders', 'order_id', 'not_null', COUNT(*) FILTER (WHERE order_id IS NULL) FROM shop_orders
UNION ALL
SELECT 'shop_orders', 'customer_id', 'not_null', COUNT(*) FILTER (WHERE customer_id IS NULL) FROM shop_orders
UNION ALL
SELECT 'shop_orders', 'order_date', 'not_null', COUNT(*) FILTER (WHERE order_date IS NULL) FROM shop_orders
UNION ALL
SELECT 'shop_orders', 'status', 'not_null', COUNT(*) FILTER (WHERE status IS NULL) FROM shop_orders
UNION ALL
SELECT 'shop_order_items', 'item_id', 'not_null', COUNT(*) FILTER (WHERE item_id IS NULL) FROM shop_order_items
UNION ALL
SELECT 'shop_order_items', 'order_id', 'not_null', COUNT(*) FILTER (WHERE order_id IS NULL) FROM shop_order_items
UNION ALL
SELECT 'shop_order_items', 'product_id', 'not_null', COUNT(*) FILTER (WHERE product_id IS NULL) FROM shop_order_items
UNION ALL
SELECT 'shop_order_items', 'quantity', 'not_null', COUNT(*) FILTER (WHERE quantity IS NULL) FROM shop_order_items
UNION ALL
SELECT 'shop_orders', 'customer_id', 'foreign_key', COUNT(*) FROM shop_orders WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM shop_customers WHERE customer_id IS NOT NULL)
UNION ALL
SELECT 'shop_order_items', 'order_id', 'foreign_key', COUNT(*) FROM shop_order_items WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
UNION ALL
SELECT 'shop_order_items', 'product_id', 'foreign_key', COUNT(*) FROM shop_order_items WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM shop_products WHERE product_id IS NOT NULL)
UNION ALL
SELECT 'shop_products', 'unit_price', 'positive', COUNT(*) FILTER (WHERE unit_price <= 0) FROM shop_products
UNION ALL
SELECT 'shop_order_items', 'quantity', 'positive', COUNT(*) FILTER (WHERE quantity <= 0) FROM shop_order_items
UNION ALL
SELECT 'shop_orders', 'status', 'allowed_values', COUNT(*) FILTER (WHERE status IS NOT NULL AND status NOT IN ('completed', 'shipped', 'processing', 'cancelled')) FROM shop_orders
UNION ALL
SELECT 'shop_customers', 'customer_name', 'max_length', COUNT(*) FILTER (WHERE length(customer_name) > 100) FROM shop_customers
UNION ALL
SELECT 'shop_customers', 'email', 'max_length', COUNT(*) FILTER (WHERE length(email) > 150) FROM shop_customers
UNION ALL
SELECT 'shop_customers', 'city', 'max_length', COUNT(*) FILTER (WHERE length(city) > 50) FROM shop_customers
UNION ALL
SELECT 'shop_products', 'product_name', 'max_length', COUNT(*) FILTER (WHERE length(product_name) > 150) FROM shop_products
UNION ALL
SELECT 'shop_products', 'category', 'max_length', COUNT(*) FILTER (WHERE length(category) > 50) FROM shop_products
UNION ALL
SELECT 'shop_orders', 'status', 'max_length', COUNT(*) FILTER (WHERE length(status) > 20) FROM shop_orders
)
SELECT table_name, column_name, rule, CAST(violations AS BIGINT) AS violations, violations > 0 AS blocking FROM r
