-- The order stream without re-delivered copies.
SELECT DISTINCT order_id, customer_id, order_date, status, ingested_at FROM shop_orders
