-- Every order row with the first reason it fails.
WITH d AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id, customer_id, order_date, status, ingested_at) AS k
    FROM shop_orders
)
SELECT order_id, customer_id, order_date, status, ingested_at,
       CASE WHEN k > 1 THEN 'duplicate'
            WHEN customer_id IS NULL THEN 'missing_customer'
            WHEN customer_id NOT IN (SELECT customer_id FROM shop_customers WHERE customer_id IS NOT NULL) THEN 'unknown_customer'
            WHEN order_date IS NULL THEN 'missing_date'
            WHEN status IS NULL THEN 'missing_status'
            WHEN status NOT IN ('completed', 'shipped', 'processing', 'cancelled') THEN 'unknown_status' END AS reason
FROM d
