-- Each change of an order's status in landing order.
WITH d AS (SELECT DISTINCT order_id, status, ingested_at FROM shop_orders),
s AS (SELECT order_id, status, ingested_at,
             LAG(status) OVER (PARTITION BY order_id ORDER BY ingested_at) AS prev,
             ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY ingested_at) AS rn FROM d)
SELECT order_id, prev AS from_status, status AS to_status, ingested_at AS changed_at
FROM s WHERE rn > 1 AND prev IS DISTINCT FROM status
