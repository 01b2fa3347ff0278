-- Order rows landing more than 48 hours after their date.
SELECT order_id, customer_id, order_date, status, ingested_at,
       CAST(floor((epoch_us(ingested_at) - epoch_us(CAST(order_date AS TIMESTAMP))) / 3600000000) AS BIGINT) AS delay_hours
FROM shop_orders
WHERE order_date IS NOT NULL AND ingested_at > CAST(order_date AS TIMESTAMP) + INTERVAL 48 HOUR
