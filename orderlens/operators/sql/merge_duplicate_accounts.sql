WITH lines AS (
    SELECT i.item_id, i.order_id, i.product_id, i.quantity, o.customer_id, o.order_date, p.category, i.quantity * p.unit_price AS line_total
    FROM shop_order_items i JOIN shop_orders o ON i.order_id = o.order_id JOIN shop_products p ON i.product_id = p.product_id
    WHERE o.status IS DISTINCT FROM 'cancelled' AND i.quantity <= 100
),
accounts AS (SELECT customer_id, min(lower(trim(email, ' '))) AS email FROM shop_customers GROUP BY customer_id),
persons AS (
    SELECT customer_id, CASE WHEN email <> '' THEN min(customer_id) OVER (PARTITION BY email) ELSE customer_id END AS person_id FROM accounts
),
bought AS (
    SELECT person_id, count(DISTINCT order_id) AS orders, sum(line_total) AS revenue FROM lines JOIN persons USING (customer_id) GROUP BY person_id
)
SELECT person_id, accounts, coalesce(orders, 0) AS total_orders, CAST(coalesce(revenue, 0) AS DOUBLE) AS total_revenue
FROM (SELECT person_id, count(*) AS accounts FROM persons GROUP BY person_id) LEFT JOIN bought USING (person_id)
