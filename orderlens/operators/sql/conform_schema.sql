-- Order lines in their declared layout.
SELECT item_id, order_id, product_id, CAST(quantity AS INTEGER) AS quantity FROM shop_order_items
