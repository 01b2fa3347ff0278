-- Cumulative per-customer totals over daily landing batches.
WITH o AS (SELECT *, CAST(ingested_at - INTERVAL 2 HOUR AS DATE) AS batch_day FROM shop_orders),
valid AS (
    SELECT o.batch_day, o.customer_id, i.order_id, i.quantity * p.unit_price AS line_total
    FROM shop_order_items i JOIN o ON i.order_id = o.order_id JOIN shop_products p ON i.product_id = p.product_id
    WHERE o.status IS DISTINCT FROM 'cancelled' AND i.quantity <= 100
),
b AS (SELECT batch_day, customer_id, COUNT(DISTINCT order_id) AS n, COALESCE(SUM(line_total), 0) AS r
      FROM valid WHERE customer_id IS NOT NULL GROUP BY batch_day, customer_id)
SELECT customer_id, COUNT(*) AS batches, CAST(SUM(n) AS BIGINT) AS total_orders, CAST(SUM(r) AS DOUBLE) AS total_revenue,
       MAX(batch_day) AS last_batch_day
FROM b GROUP BY customer_id
