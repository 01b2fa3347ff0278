WITH mark AS (SELECT coalesce(max(start_time), TIMESTAMP '2000-01-01') AS w FROM run_ledger WHERE status = 'success'),
lines AS (
    SELECT i.item_id, i.order_id, i.product_id, i.quantity, o.customer_id, o.order_date, p.category, i.quantity * p.unit_price AS line_total
    FROM shop_order_items i JOIN shop_orders o ON i.order_id = o.order_id JOIN shop_products p ON i.product_id = p.product_id
    WHERE o.status IS DISTINCT FROM 'cancelled' AND i.quantity <= 100
),
both_ AS (
    SELECT 'full_refresh' AS report, customer_id, category, line_total FROM lines
    UNION ALL SELECT 'incremental', customer_id, category, line_total FROM lines, mark WHERE CAST(order_date AS TIMESTAMP) > w
),
revenue AS (
    SELECT report, customer_id, CAST(coalesce(sum(line_total), 0) AS DOUBLE) AS revenue, count(category) AS categories
    FROM both_ WHERE customer_id IS NOT NULL GROUP BY ALL
),
flagged AS (
    SELECT r.*, coalesce(revenue > mean + 3 * deviation, false) AS outlier
    FROM revenue r JOIN (SELECT report, avg(revenue) AS mean, stddev_samp(revenue) AS deviation FROM revenue GROUP BY report) USING (report)
)
SELECT report, count(*) AS total_records, count(*) = count(customer_name) AS no_nulls, bool_and(revenue > 0) AS revenue_positive,
    count(*) = count(DISTINCT customer_id) AS unique_ids, count(*) FILTER (outlier) AS outliers_found
FROM flagged JOIN shop_customers USING (customer_id)
WHERE report = 'incremental' OR categories > 0
GROUP BY report
