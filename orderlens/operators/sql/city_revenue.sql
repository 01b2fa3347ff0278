-- Buying customers, orders and revenue per home city.
WITH valid AS (
    SELECT i.item_id, i.order_id, o.customer_id, o.order_date, o.status, i.product_id,
           p.category, i.quantity, p.unit_price, i.quantity * p.unit_price AS line_total
    FROM shop_order_items i
    JOIN shop_orders o ON i.order_id = o.order_id
    JOIN shop_products p ON i.product_id = p.product_id
    WHERE o.status IS DISTINCT FROM 'cancelled' AND i.quantity <= 100
),
c AS (SELECT DISTINCT customer_id, city FROM shop_customers)
SELECT c.city, COUNT(DISTINCT v.customer_id) AS customers, COUNT(DISTINCT v.order_id) AS orders, CAST(COALESCE(SUM(line_total), 0) AS DOUBLE) AS revenue
FROM valid v JOIN c ON v.customer_id = c.customer_id GROUP BY c.city
