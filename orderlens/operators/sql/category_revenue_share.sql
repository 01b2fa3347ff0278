-- Each category's share of revenue per month of order date.
WITH valid AS (
    SELECT i.item_id, i.order_id, o.customer_id, o.order_date, o.status, i.product_id,
           p.category, i.quantity, p.unit_price, i.quantity * p.unit_price AS line_total
    FROM shop_order_items i
    JOIN shop_orders o ON i.order_id = o.order_id
    JOIN shop_products p ON i.product_id = p.product_id
    WHERE o.status IS DISTINCT FROM 'cancelled' AND i.quantity <= 100
),
pc AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, category, COALESCE(SUM(line_total), 0) AS rev
       FROM valid WHERE order_date IS NOT NULL GROUP BY 1, 2),
m AS (SELECT month, SUM(rev) AS month_rev FROM pc GROUP BY month)
SELECT pc.month, pc.category, CAST(pc.rev AS DOUBLE) AS revenue,
       CASE WHEN m.month_rev = 0 THEN NULL ELSE CAST(pc.rev AS DOUBLE) / CAST(m.month_rev AS DOUBLE) END AS share
FROM pc JOIN m ON pc.month = m.month
