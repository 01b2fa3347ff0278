-- Rows read and written per raw table.
SELECT 'shop_customers' AS table_name, COUNT(*) AS rows_read, COUNT(*) AS rows_written FROM shop_customers
UNION ALL SELECT 'shop_products', COUNT(*), COUNT(*) FROM shop_products
UNION ALL SELECT 'shop_orders', COUNT(*), COUNT(*) FROM shop_orders
UNION ALL SELECT 'shop_order_items', COUNT(*), COUNT(*) FROM shop_order_items
UNION ALL SELECT 'run_ledger', COUNT(*), COUNT(*) FROM run_ledger
