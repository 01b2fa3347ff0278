-- Customers of each first-purchase month who buy again n months later, with
-- the cohort's size (its customers in month 0) and their share of it.
WITH valid AS (
    SELECT i.item_id, i.order_id, o.customer_id, o.order_date, o.status, i.product_id,
           p.category, i.quantity, p.unit_price, i.quantity * p.unit_price AS line_total
    FROM shop_order_items i
    JOIN shop_orders o ON i.order_id = o.order_id
    JOIN shop_products p ON i.product_id = p.product_id
    WHERE o.status IS DISTINCT FROM 'cancelled' AND i.quantity <= 100
),
months AS (
    SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS order_month
    FROM valid
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
),
cohorts AS (
    SELECT customer_id, MIN(order_month) AS cohort_month FROM months GROUP BY customer_id
),
active AS (
    SELECT c.cohort_month,
           CAST((year(m.order_month) - year(c.cohort_month)) * 12
                + month(m.order_month) - month(c.cohort_month) AS INTEGER) AS months_since_first,
           COUNT(*) AS customers
    FROM months m JOIN cohorts c ON m.customer_id = c.customer_id
    GROUP BY 1, 2
),
sizes AS (
    SELECT cohort_month, customers AS cohort_customers FROM active WHERE months_since_first = 0
)
SELECT a.cohort_month, a.months_since_first, a.customers, s.cohort_customers,
       CAST(a.customers AS DOUBLE) / s.cohort_customers AS retention
FROM active a JOIN sizes s ON a.cohort_month = s.cohort_month
