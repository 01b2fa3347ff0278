-- Revenue per order date and over the trailing seven calendar days.
WITH valid AS (
    SELECT i.item_id, i.order_id, o.customer_id, o.order_date, o.status, i.product_id,
           p.category, i.quantity, p.unit_price, i.quantity * p.unit_price AS line_total
    FROM shop_order_items i
    JOIN shop_orders o ON i.order_id = o.order_id
    JOIN shop_products p ON i.product_id = p.product_id
    WHERE o.status IS DISTINCT FROM 'cancelled' AND i.quantity <= 100
),
d AS (SELECT order_date, COALESCE(SUM(line_total), 0) AS rev FROM valid WHERE order_date IS NOT NULL GROUP BY order_date)
SELECT a.order_date, CAST(a.rev AS DOUBLE) AS revenue,
       CAST((SELECT SUM(b.rev) FROM d b WHERE b.order_date BETWEEN a.order_date - INTERVAL 6 DAY AND a.order_date) AS DOUBLE)
           AS trailing_7d_revenue
FROM d a
