-- The orders source of the job spec.
SELECT order_id, customer_id, order_date, status, ingested_at FROM shop_orders
