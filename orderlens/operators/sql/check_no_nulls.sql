-- The 'No Nulls' check of the full-refresh customer summary.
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
summary AS (
    SELECT t.customer_id, c.customer_name, t.total_orders, t.total_revenue,
           t.total_revenue / t.total_orders AS avg_order_value, top.top_category
    FROM totals t
    JOIN top ON t.customer_id = top.customer_id
    JOIN shop_customers c ON t.customer_id = c.customer_id
),
counts AS (
    SELECT COUNT(*) FILTER (WHERE customer_id IS NULL OR customer_name IS NULL) AS nulls,
           COUNT(*) FILTER (WHERE NOT COALESCE(total_revenue > 0 AND NOT isnan(total_revenue), FALSE)) AS non_positive,
           COUNT(*) - COUNT(DISTINCT COALESCE(CAST(customer_id AS VARCHAR), '<null>')) AS repeats,
           COUNT(*) FILTER (WHERE NOT COALESCE(total_orders > 0, FALSE)) AS no_orders
    FROM summary
)
SELECT 'No Nulls' AS check_name, CAST(nulls AS BIGINT) AS violations, nulls = 0 AS passed FROM counts
