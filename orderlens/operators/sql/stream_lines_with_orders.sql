-- Line rows joined to order rows within the landing-time bound.
SELECT i.item_id, i.order_id, i.quantity, i.ingested_at AS line_ingested_at, o.customer_id, o.status,
       o.ingested_at AS order_ingested_at
FROM shop_order_items i JOIN shop_orders o ON i.order_id = o.order_id
WHERE i.ingested_at BETWEEN o.ingested_at - INTERVAL 1 DAY AND o.ingested_at + INTERVAL 61 DAY
