-- Repeated values of the primary keys and the unique e-mail.
WITH v AS (
    SELECT 'shop_customers' AS table_name, 'customer_id' AS column_name, CAST(customer_id AS VARCHAR) AS value FROM shop_customers
    UNION ALL SELECT 'shop_customers', 'email', email FROM shop_customers
    UNION ALL SELECT 'shop_products', 'product_id', CAST(product_id AS VARCHAR) FROM shop_products
    UNION ALL SELECT 'shop_orders', 'order_id', CAST(order_id AS VARCHAR) FROM shop_orders
    UNION ALL SELECT 'shop_order_items', 'item_id', CAST(item_id AS VARCHAR) FROM shop_order_items
),
n AS (SELECT table_name, column_name, value, COUNT(*) AS n FROM v WHERE value IS NOT NULL GROUP BY ALL)
SELECT table_name, column_name, COUNT(*) FILTER (WHERE n > 1) AS duplicated_values,
       CAST(SUM(n) - COUNT(*) AS BIGINT) AS surplus_rows
FROM n GROUP BY table_name, column_name
