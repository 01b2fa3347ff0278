-- Orders that contribute nothing to revenue.
WITH valid AS (
    SELECT i.item_id, i.order_id, o.customer_id, o.order_date, o.status, i.product_id,
           p.category, i.quantity, p.unit_price, i.quantity * p.unit_price AS line_total
    FROM shop_order_items i
    JOIN shop_orders o ON i.order_id = o.order_id
    JOIN shop_products p ON i.product_id = p.product_id
    WHERE o.status IS DISTINCT FROM 'cancelled' AND i.quantity <= 100
)
SELECT o.order_id, MAX(o.customer_id) AS customer_id, MAX(o.order_date) AS order_date,
       COUNT(*) AS order_rows,
       COALESCE((SELECT COUNT(*) FROM shop_order_items i WHERE i.order_id = o.order_id), 0) AS line_rows
FROM shop_orders o
WHERE o.order_id NOT IN (SELECT order_id FROM valid)
GROUP BY o.order_id
