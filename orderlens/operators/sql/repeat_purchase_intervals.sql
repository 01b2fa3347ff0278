-- Days between a customer's consecutive distinct purchase dates over valid
-- lines: number of such gaps and of customers with one, per gap length.
WITH valid AS (
    SELECT i.item_id, i.order_id, o.customer_id, o.order_date, o.status, i.product_id,
           p.category, i.quantity, p.unit_price, i.quantity * p.unit_price AS line_total
    FROM shop_order_items i
    JOIN shop_orders o ON i.order_id = o.order_id
    JOIN shop_products p ON i.product_id = p.product_id
    WHERE o.status IS DISTINCT FROM 'cancelled' AND i.quantity <= 100
),
days AS (
    SELECT DISTINCT customer_id, order_date FROM valid
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
),
gaps AS (
    SELECT customer_id,
           CAST(datediff('day', LAG(order_date) OVER (PARTITION BY customer_id ORDER BY order_date),
                         order_date) AS INTEGER) AS gap_days
    FROM days
)
SELECT gap_days, COUNT(*) AS gaps, COUNT(DISTINCT customer_id) AS customers
FROM gaps WHERE gap_days IS NOT NULL GROUP BY gap_days
