WITH starts AS (SELECT DISTINCT start_time AS s FROM run_ledger WHERE status = 'success'),
runs AS (
    SELECT s, coalesce(lag(s) OVER (ORDER BY s), TIMESTAMP '2000-01-01') AS mark FROM starts
    UNION ALL SELECT TIMESTAMP '9999-01-01', coalesce(max(s), TIMESTAMP '2000-01-01') FROM starts
),
items AS (SELECT DISTINCT * FROM shop_order_items),
read_ AS (
    SELECT DISTINCT i.item_id
    FROM items i JOIN shop_orders o USING (order_id) JOIN runs r ON i.ingested_at < r.s AND o.ingested_at < r.s AND CAST(o.order_date AS TIMESTAMP) > r.mark
),
state AS (SELECT order_id, max_by(struct_pack(customer_id, status), ingested_at) AS s FROM shop_orders GROUP BY order_id)
SELECT state.s.customer_id AS customer_id, count(DISTINCT i.order_id) AS total_orders,
    CAST(coalesce(sum(i.quantity * p.unit_price), 0) AS DOUBLE) AS total_revenue
FROM items i JOIN state USING (order_id) JOIN shop_products p USING (product_id)
WHERE i.quantity <= 100 AND state.s.customer_id IS NOT NULL AND state.s.status IS DISTINCT FROM 'cancelled'
    AND i.item_id NOT IN (SELECT item_id FROM read_)
GROUP BY 1
