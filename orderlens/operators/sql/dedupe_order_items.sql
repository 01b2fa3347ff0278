-- One row per order line id.
SELECT DISTINCT item_id, order_id, product_id, quantity, ingested_at FROM shop_order_items
