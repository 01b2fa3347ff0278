-- The whole order table.
SELECT order_id, customer_id, order_date, status, ingested_at FROM shop_orders
