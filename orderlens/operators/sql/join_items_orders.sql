-- Order lines with each matching order row.
SELECT i.item_id, i.order_id, i.product_id, i.quantity, i.ingested_at, o.customer_id, o.order_date, o.status
FROM shop_order_items i JOIN shop_orders o ON i.order_id = o.order_id
