-- Landed order rows per hour of landing time.
SELECT date_trunc('hour', ingested_at) AS window_start, date_trunc('hour', ingested_at) + INTERVAL 1 HOUR AS window_end,
       COUNT(*) AS order_rows, COUNT(*) FILTER (WHERE status = 'cancelled') AS cancelled_rows,
       COUNT(*) FILTER (WHERE status IS NULL OR status NOT IN ('completed', 'shipped', 'processing', 'cancelled')) AS bad_status_rows
FROM shop_orders GROUP BY 1, 2
