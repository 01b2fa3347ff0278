-- Orders and units per number of valid lines per order.
WITH valid AS (
    SELECT i.item_id, i.order_id, o.customer_id, o.order_date, o.status, i.product_id,
           p.category, i.quantity, p.unit_price, i.quantity * p.unit_price AS line_total
    FROM shop_order_items i
    JOIN shop_orders o ON i.order_id = o.order_id
    JOIN shop_products p ON i.product_id = p.product_id
    WHERE o.status IS DISTINCT FROM 'cancelled' AND i.quantity <= 100
),
b AS (SELECT order_id, COUNT(*) AS basket_size, SUM(quantity) AS units FROM valid GROUP BY order_id)
SELECT basket_size, COUNT(*) AS orders, CAST(SUM(units) AS BIGINT) AS units FROM b GROUP BY basket_size
