-- Products holding at least one percent of all valid lines, with their line counts.
WITH valid AS (
    SELECT i.item_id, i.order_id, o.customer_id, o.order_date, o.status, i.product_id,
           p.category, i.quantity, p.unit_price, i.quantity * p.unit_price AS line_total
    FROM shop_order_items i
    JOIN shop_orders o ON i.order_id = o.order_id
    JOIN shop_products p ON i.product_id = p.product_id
    WHERE o.status IS DISTINCT FROM 'cancelled' AND i.quantity <= 100
),
c AS (SELECT product_id, COUNT(*) AS n FROM valid GROUP BY product_id)
SELECT product_id, CAST(n AS DOUBLE) AS lines_estimate FROM c
WHERE n >= 0.01 * (SELECT COUNT(*) FROM valid)
