-- Per category: products, orders, customers, units, revenue.
WITH valid AS (
    SELECT i.item_id, i.order_id, o.customer_id, o.order_date, o.status, i.product_id,
           p.category, i.quantity, p.unit_price, i.quantity * p.unit_price AS line_total
    FROM shop_order_items i
    JOIN shop_orders o ON i.order_id = o.order_id
    JOIN shop_products p ON i.product_id = p.product_id
    WHERE o.status IS DISTINCT FROM 'cancelled' AND i.quantity <= 100
)
SELECT category, COUNT(DISTINCT product_id) AS products, COUNT(DISTINCT order_id) AS orders,
       COUNT(DISTINCT customer_id) AS customers, CAST(SUM(quantity) AS BIGINT) AS units, CAST(COALESCE(SUM(line_total), 0) AS DOUBLE) AS revenue
FROM valid GROUP BY category
