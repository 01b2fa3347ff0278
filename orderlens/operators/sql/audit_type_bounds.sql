-- Text longer than declared and prices outside DECIMAL(10,2).
SELECT 'shop_customers' AS table_name, 'customer_name' AS column_name, 'varchar(100)' AS bound, COUNT(*) FILTER (WHERE length(customer_name) > 100) AS violations FROM shop_customers
UNION ALL
SELECT 'shop_customers' AS table_name, 'email' AS column_name, 'varchar(150)' AS bound, COUNT(*) FILTER (WHERE length(email) > 150) AS violations FROM shop_customers
UNION ALL
SELECT 'shop_customers' AS table_name, 'city' AS column_name, 'varchar(50)' AS bound, COUNT(*) FILTER (WHERE length(city) > 50) AS violations FROM shop_customers
UNION ALL
SELECT 'shop_products' AS table_name, 'product_name' AS column_name, 'varchar(150)' AS bound, COUNT(*) FILTER (WHERE length(product_name) > 150) AS violations FROM shop_products
UNION ALL
SELECT 'shop_products' AS table_name, 'category' AS column_name, 'varchar(50)' AS bound, COUNT(*) FILTER (WHERE length(category) > 50) AS violations FROM shop_products
UNION ALL
SELECT 'shop_orders' AS table_name, 'status' AS column_name, 'varchar(20)' AS bound, COUNT(*) FILTER (WHERE length(status) > 20) AS violations FROM shop_orders
UNION ALL
SELECT 'shop_products', 'unit_price', 'decimal(10,2)', COUNT(*) FILTER (WHERE unit_price IS NOT NULL AND (TRY_CAST(unit_price AS DECIMAL(10,2)) IS NULL OR TRY_CAST(unit_price AS DECIMAL(10,2)) <> unit_price)) FROM shop_products
