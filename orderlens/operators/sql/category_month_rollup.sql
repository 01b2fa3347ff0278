-- Revenue by month and category with subtotals and a total.
WITH valid AS (
    SELECT i.item_id, i.order_id, o.customer_id, o.order_date, o.status, i.product_id,
           p.category, i.quantity, p.unit_price, i.quantity * p.unit_price AS line_total
    FROM shop_order_items i
    JOIN shop_orders o ON i.order_id = o.order_id
    JOIN shop_products p ON i.product_id = p.product_id
    WHERE o.status IS DISTINCT FROM 'cancelled' AND i.quantity <= 100
),
m AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, category, order_id, line_total FROM valid)
SELECT 'month_category' AS level, month, category, COUNT(DISTINCT order_id) AS orders, CAST(COALESCE(SUM(line_total), 0) AS DOUBLE) AS revenue
FROM m GROUP BY month, category
UNION ALL
SELECT 'month', month, NULL, COUNT(DISTINCT order_id), CAST(COALESCE(SUM(line_total), 0) AS DOUBLE) FROM m GROUP BY month
UNION ALL
SELECT 'total', NULL, NULL, COUNT(DISTINCT order_id), CAST(COALESCE(SUM(line_total), 0) AS DOUBLE) FROM m
