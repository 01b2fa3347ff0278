-- Pairings with quantity at most 100.
WITH pairs AS (
    SELECT i.item_id, i.order_id, o.customer_id, o.order_date, o.status, i.product_id,
           p.category, i.quantity, p.unit_price, i.quantity * p.unit_price AS line_total
    FROM shop_order_items i
    JOIN shop_orders o ON i.order_id = o.order_id
    JOIN shop_products p ON i.product_id = p.product_id
)
SELECT item_id, order_id, customer_id, order_date, status, product_id, category, quantity, unit_price, CAST(line_total AS DECIMAL(21,2)) AS line_total FROM pairs WHERE quantity <= 100
