-- Per-product summary of orders dated after the watermark.
WITH wm AS (
    SELECT COALESCE(MAX(start_time), TIMESTAMP '2000-01-01 00:00:00') AS w
    FROM run_ledger WHERE status = 'success'
),
since AS (SELECT o.* FROM shop_orders o, wm WHERE CAST(o.order_date AS TIMESTAMP) > wm.w),
valid AS (
    SELECT i.item_id, i.order_id, o.customer_id, o.order_date, o.status, i.product_id,
           p.category, i.quantity, p.unit_price, i.quantity * p.unit_price AS line_total
    FROM shop_order_items i
    JOIN since o ON i.order_id = o.order_id
    JOIN shop_products p ON i.product_id = p.product_id
    WHERE o.status IS DISTINCT FROM 'cancelled' AND i.quantity <= 100
)
SELECT v.product_id, p.product_name, p.category, COUNT(DISTINCT v.order_id) AS total_orders,
       CAST(SUM(v.quantity) AS BIGINT) AS total_quantity, CAST(COALESCE(SUM(v.line_total), 0) AS DOUBLE) AS total_revenue
FROM valid v JOIN shop_products p ON v.product_id = p.product_id
GROUP BY v.product_id, p.product_name, p.category
