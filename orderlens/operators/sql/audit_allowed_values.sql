-- Order statuses outside the four allowed values.
SELECT status, COUNT(*) AS rows FROM shop_orders
WHERE status IS NOT NULL AND status NOT IN ('completed', 'shipped', 'processing', 'cancelled')
GROUP BY status
