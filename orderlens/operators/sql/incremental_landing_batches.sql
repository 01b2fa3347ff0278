-- Per daily 02:00 landing run and customer: orders and revenue.
WITH o AS (
    SELECT *, CASE WHEN ingested_at < TIMESTAMP '2023-01-02 02:00:00' THEN TIMESTAMP '2023-01-02 02:00:00'
                   ELSE CAST(CAST(ingested_at - INTERVAL 2 HOUR AS DATE) + 1 AS TIMESTAMP) + INTERVAL 2 HOUR END AS run_start
    FROM shop_orders WHERE ingested_at < TIMESTAMP '2026-07-01 02:00:00'
),
valid AS (
    SELECT o.run_start, o.customer_id, i.order_id, i.quantity * p.unit_price AS line_total
    FROM shop_order_items i JOIN o ON i.order_id = o.order_id JOIN shop_products p ON i.product_id = p.product_id
    WHERE o.status IS DISTINCT FROM 'cancelled' AND i.quantity <= 100
)
SELECT run_start, customer_id, COUNT(DISTINCT order_id) AS total_orders, CAST(COALESCE(SUM(line_total), 0) AS DOUBLE) AS total_revenue
FROM valid WHERE customer_id IS NOT NULL GROUP BY run_start, customer_id
