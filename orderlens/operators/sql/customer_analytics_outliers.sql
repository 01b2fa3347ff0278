-- Outlier-flagged seven-column summary.
WITH valid AS (
    SELECT i.item_id, i.order_id, o.customer_id, o.order_date, o.status, i.product_id,
           p.category, i.quantity, p.unit_price, i.quantity * p.unit_price AS line_total
    FROM shop_order_items i
    JOIN shop_orders o ON i.order_id = o.order_id
    JOIN shop_products p ON i.product_id = p.product_id
    WHERE o.status IS DISTINCT FROM 'cancelled' AND i.quantity <= 100
),
totals AS (
    SELECT customer_id, COUNT(DISTINCT order_id) AS total_orders, CAST(COALESCE(SUM(line_total), 0) AS DOUBLE) AS total_revenue
    FROM valid WHERE customer_id IS NOT NULL GROUP BY customer_id
),
stats AS (SELECT AVG(total_revenue) + 3 * STDDEV_SAMP(total_revenue) AS threshold FROM totals),
flagged AS (
    SELECT t.*, COALESCE(t.total_revenue > s.threshold, FALSE) AS is_outlier FROM totals t, stats s
),
cat AS (
    SELECT customer_id, category, COALESCE(SUM(line_total), 0) AS revenue
    FROM valid WHERE customer_id IS NOT NULL AND category IS NOT NULL
    GROUP BY customer_id, category
),
top AS (
    SELECT customer_id, category AS top_category FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY revenue DESC, category) AS rn
        FROM cat) WHERE rn = 1
),
outlier_summary AS (
    SELECT f.customer_id, f.total_orders, f.total_revenue,
           f.total_revenue / f.total_orders AS avg_order_value, f.is_outlier, top.top_category,
           c.customer_name
    FROM flagged f JOIN top ON f.customer_id = top.customer_id
    JOIN shop_customers c ON f.customer_id = c.customer_id
)
SELECT * FROM outlier_summary
