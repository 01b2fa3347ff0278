-- Per month of order date: orders, orders with a row landing more than one
-- day after their date, that share, the largest lag in days and the orders
-- dated after the day they landed.
WITH per_order AS (
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, order_id,
           MAX(datediff('day', order_date, CAST(ingested_at AS DATE))) AS max_lag,
           MIN(datediff('day', order_date, CAST(ingested_at AS DATE))) AS min_lag
    FROM shop_orders
    WHERE order_date IS NOT NULL AND ingested_at IS NOT NULL
    GROUP BY 1, 2
)
SELECT order_month,
       COUNT(*) AS orders,
       COUNT(*) FILTER (WHERE max_lag > 1) AS late_orders,
       CAST(COUNT(*) FILTER (WHERE max_lag > 1) AS DOUBLE) / COUNT(*) AS late_share,
       CAST(MAX(max_lag) AS INTEGER) AS max_lag_days,
       COUNT(*) FILTER (WHERE min_lag < 0) AS future_dated_orders
FROM per_order
GROUP BY order_month
