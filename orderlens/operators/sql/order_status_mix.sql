-- Order rows and distinct orders per month and recorded status.
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, status, COUNT(*) AS order_rows,
       COUNT(DISTINCT order_id) AS orders
FROM shop_orders GROUP BY 1, 2
