-- Non-positive prices and quantities.
SELECT 'shop_products' AS table_name, 'unit_price' AS column_name, COUNT(*) FILTER (WHERE unit_price <= 0) AS violations FROM shop_products
UNION ALL
SELECT 'shop_order_items', 'quantity', COUNT(*) FILTER (WHERE quantity <= 0) FROM shop_order_items
