-- Five-column full refresh over all orders.
WITH valid AS (
    SELECT i.item_id, i.order_id, o.customer_id, o.order_date, o.status, i.product_id,
           p.category, i.quantity, p.unit_price, i.quantity * p.unit_price AS line_total
    FROM shop_order_items i
    JOIN shop_orders o ON i.order_id = o.order_id
    JOIN shop_products p ON i.product_id = p.product_id
    WHERE o.status IS DISTINCT FROM 'cancelled' AND i.quantity <= 100
),
totals AS (SELECT customer_id, COUNT(DISTINCT order_id) AS total_orders, CAST(COALESCE(SUM(line_total), 0) AS DOUBLE) AS total_revenue
           FROM valid WHERE customer_id IS NOT NULL GROUP BY customer_id),
stats AS (SELECT AVG(total_revenue) + 3 * STDDEV_SAMP(total_revenue) AS threshold FROM totals)
SELECT t.customer_id, t.total_orders, t.total_revenue, COALESCE(t.total_revenue > s.threshold, FALSE) AS is_outlier,
       c.customer_name
FROM totals t CROSS JOIN stats s JOIN shop_customers c ON t.customer_id = c.customer_id
