-- Every day on which anything landed, each order's state and lines as known at its end.
WITH days AS (
    SELECT order_id, CAST(ingested_at AS DATE) AS day FROM shop_orders UNION SELECT order_id, CAST(ingested_at AS DATE) FROM shop_order_items
),
lines AS (
    SELECT i.order_id, i.ingested_at, i.quantity * p.unit_price AS amount
    FROM (SELECT DISTINCT * FROM shop_order_items) i JOIN shop_products p USING (product_id) WHERE i.quantity <= 100
),
states AS (
    SELECT d.order_id, d.day, max_by(struct_pack(customer_id, status), ingested_at) AS s
    FROM days d JOIN shop_orders o ON o.order_id = d.order_id AND CAST(o.ingested_at AS DATE) <= d.day GROUP BY ALL
),
worth AS (
    SELECT d.order_id, d.day, count(*) AS n, coalesce(sum(amount), 0) AS revenue
    FROM days d JOIN lines l ON l.order_id = d.order_id AND CAST(l.ingested_at AS DATE) <= d.day GROUP BY ALL
),
held AS (
    SELECT order_id, day, lead(day) OVER (PARTITION BY order_id ORDER BY day) AS until,
        CASE WHEN s.status IS DISTINCT FROM 'cancelled' AND n > 0 THEN s.customer_id END AS customer_id, revenue
    FROM days LEFT JOIN states USING (order_id, day) LEFT JOIN worth USING (order_id, day)
),
changes AS (
    SELECT customer_id, day, sum(orders) AS orders, sum(revenue) AS revenue
    FROM (
        SELECT customer_id, day, 1 AS orders, revenue FROM held WHERE customer_id IS NOT NULL
        UNION ALL SELECT customer_id, until, -1, -revenue FROM held WHERE customer_id IS NOT NULL AND until IS NOT NULL
    ) GROUP BY ALL HAVING sum(orders) <> 0 OR sum(revenue) <> 0
)
SELECT customer_id, day AS valid_from, CAST(lead(day) OVER w - INTERVAL 1 DAY AS DATE) AS valid_to,
    CAST(sum(orders) OVER w AS BIGINT) AS total_orders, CAST(sum(revenue) OVER w AS DOUBLE) AS total_revenue
FROM changes WINDOW w AS (PARTITION BY customer_id ORDER BY day)
