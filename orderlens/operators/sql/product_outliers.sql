-- Products flagged when revenue exceeds mean + 3 sample deviations.
WITH valid AS (
    SELECT i.item_id, i.order_id, o.customer_id, o.order_date, o.status, i.product_id,
           p.category, i.quantity, p.unit_price, i.quantity * p.unit_price AS line_total
    FROM shop_order_items i
    JOIN shop_orders o ON i.order_id = o.order_id
    JOIN shop_products p ON i.product_id = p.product_id
    WHERE o.status IS DISTINCT FROM 'cancelled' AND i.quantity <= 100
),
pr AS (SELECT product_id, CAST(COALESCE(SUM(line_total), 0) AS DOUBLE) AS total_revenue FROM valid GROUP BY product_id),
s AS (SELECT AVG(total_revenue) + 3 * STDDEV_SAMP(total_revenue) AS t FROM pr)
SELECT product_id, total_revenue, COALESCE(total_revenue > t, FALSE) AS is_outlier FROM pr, s
