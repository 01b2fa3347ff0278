-- Latest landed row per order and its number of distinct rows.
WITH ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) AS rn,
           COUNT(DISTINCT ingested_at) OVER (PARTITION BY order_id) AS versions
    FROM shop_orders
)
SELECT order_id, customer_id, order_date, status, ingested_at, versions FROM ranked WHERE rn = 1
