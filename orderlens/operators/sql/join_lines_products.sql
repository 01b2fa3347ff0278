-- Lines with orders, joined to products.
SELECT i.item_id, i.order_id, i.product_id, i.quantity, i.ingested_at, o.customer_id, o.order_date, o.status,
       p.category, p.unit_price, CAST(i.quantity * p.unit_price AS DECIMAL(21,2)) AS line_total
FROM shop_order_items i JOIN shop_orders o ON i.order_id = o.order_id JOIN shop_products p ON i.product_id = p.product_id
