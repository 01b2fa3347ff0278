-- Customer totals with the top category.
WITH valid AS (
    SELECT i.item_id, i.order_id, o.customer_id, o.order_date, o.status, i.product_id,
           p.category, i.quantity, p.unit_price, i.quantity * p.unit_price AS line_total
    FROM shop_order_items i
    JOIN shop_orders o ON i.order_id = o.order_id
    JOIN shop_products p ON i.product_id = p.product_id
    WHERE o.status IS DISTINCT FROM 'cancelled' AND i.quantity <= 100
),
t AS (SELECT customer_id, COUNT(DISTINCT order_id) AS total_orders, CAST(COALESCE(SUM(line_total), 0) AS DOUBLE) AS total_revenue
      FROM valid WHERE customer_id IS NOT NULL GROUP BY customer_id),
c AS (SELECT customer_id, category, COALESCE(SUM(line_total), 0) AS revenue FROM valid
      WHERE customer_id IS NOT NULL AND category IS NOT NULL GROUP BY customer_id, category),
top AS (SELECT customer_id, category FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY revenue DESC, category) AS rn FROM c) WHERE rn = 1)
SELECT t.customer_id, t.total_orders, t.total_revenue, t.total_revenue / t.total_orders AS avg_order_value,
       top.category AS top_category
FROM t JOIN top ON t.customer_id = top.customer_id
