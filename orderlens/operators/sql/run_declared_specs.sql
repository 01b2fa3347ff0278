WITH mark AS (SELECT coalesce(max(start_time), TIMESTAMP '2000-01-01') AS w FROM run_ledger WHERE status = 'success'),
lines AS (
    SELECT i.item_id, i.order_id, i.product_id, i.quantity, o.customer_id, o.order_date, p.category, i.quantity * p.unit_price AS line_total
    FROM shop_order_items i JOIN shop_orders o ON i.order_id = o.order_id JOIN shop_products p ON i.product_id = p.product_id
    WHERE o.status IS DISTINCT FROM 'cancelled' AND i.quantity <= 100
),
batch AS (SELECT * FROM lines, mark WHERE CAST(order_date AS TIMESTAMP) > w),
customers AS (
    SELECT customer_id AS id, revenue, customer_name AS name
    FROM (SELECT customer_id, coalesce(sum(line_total), 0) AS revenue FROM batch WHERE customer_id IS NOT NULL GROUP BY customer_id)
    JOIN shop_customers USING (customer_id)
),
products AS (
    SELECT product_id AS id, revenue, product_name AS name
    FROM (SELECT product_id, coalesce(sum(line_total), 0) AS revenue FROM batch GROUP BY product_id) JOIN shop_products USING (product_id)
),
both_ AS (
    SELECT 'customer_analytics' AS t, * FROM customers UNION ALL SELECT 'product_analytics', * FROM products
),
judged AS (
    SELECT names.t AS target_table, count(id) AS n, CAST(coalesce(sum(revenue), 0) AS DOUBLE) AS revenue,
        count(id) = count(name) AND coalesce(bool_and(revenue > 0), true) AND count(id) = count(DISTINCT id) AS passed
    FROM (VALUES ('customer_analytics'), ('product_analytics')) names(t) LEFT JOIN both_ USING (t) GROUP BY names.t
)
SELECT target_table, n AS summary_rows, revenue AS total_revenue, passed AS checks_passed, CASE WHEN passed THEN n ELSE 0 END AS rows_loaded
FROM judged
