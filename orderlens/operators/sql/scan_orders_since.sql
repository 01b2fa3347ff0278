-- Order rows dated after the watermark.
WITH wm AS (
    SELECT COALESCE(MAX(start_time), TIMESTAMP '2000-01-01 00:00:00') AS w
    FROM run_ledger WHERE status = 'success'
)
SELECT o.order_id, o.customer_id, o.order_date, o.status, o.ingested_at
FROM shop_orders o, wm WHERE CAST(o.order_date AS TIMESTAMP) > wm.w
