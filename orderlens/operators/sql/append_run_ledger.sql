-- The ledger after one incremental run started 2026-01-01 02:00.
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
),
totals AS (
    SELECT customer_id, COUNT(DISTINCT order_id) AS total_orders, CAST(COALESCE(SUM(line_total), 0) AS DOUBLE) AS total_revenue
    FROM valid WHERE customer_id IS NOT NULL GROUP BY customer_id
),
stats AS (SELECT AVG(total_revenue) + 3 * STDDEV_SAMP(total_revenue) AS threshold FROM totals),
batch AS (
    SELECT t.customer_id, t.total_orders, t.total_revenue,
           COALESCE(t.total_revenue > s.threshold, FALSE) AS is_outlier, c.customer_name
    FROM totals t CROSS JOIN stats s JOIN shop_customers c ON t.customer_id = c.customer_id
),
counts AS (
    SELECT COUNT(*) FILTER (WHERE customer_id IS NULL OR customer_name IS NULL) AS nulls,
           COUNT(*) FILTER (WHERE NOT COALESCE(total_revenue > 0 AND NOT isnan(total_revenue), FALSE)) AS non_positive,
           COUNT(*) - COUNT(DISTINCT COALESCE(CAST(customer_id AS VARCHAR), '<null>')) AS repeats,
           COUNT(*) FILTER (WHERE NOT COALESCE(total_orders > 0, FALSE)) AS no_orders
    FROM batch
),
n AS (SELECT COUNT(*) AS rows FROM batch)
SELECT start_time, end_time, rows_processed, status FROM run_ledger
UNION ALL
SELECT TIMESTAMP '2026-01-01 02:00:00', TIMESTAMP '2026-01-01 02:05:00',
       CASE WHEN n.rows > 0 AND nulls = 0 AND non_positive = 0 AND repeats = 0 THEN n.rows ELSE 0 END,
       CASE WHEN n.rows = 0 OR (nulls = 0 AND non_positive = 0 AND repeats = 0) THEN 'success' ELSE 'failed' END
FROM counts, n
