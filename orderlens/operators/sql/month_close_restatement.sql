WITH now_ AS (
    SELECT order_id, max_by(struct_pack(order_date, status), ingested_at) AS s FROM shop_orders GROUP BY order_id
),
dated AS (
    SELECT order_id, s.status AS status_now, date_trunc('month', s.order_date) AS month, date_trunc('month', s.order_date) + INTERVAL 1 MONTH AS close
    FROM now_ WHERE s.order_date IS NOT NULL
),
closed AS (
    SELECT o.order_id, max_by(struct_pack(status), ingested_at) AS s
    FROM shop_orders o JOIN dated USING (order_id) WHERE ingested_at < close GROUP BY o.order_id
),
lines AS (
    SELECT month, i.quantity * p.unit_price AS amount, status_now IS DISTINCT FROM 'cancelled' AS is_now,
        c.order_id IS NOT NULL AND i.ingested_at < close AND c.s.status IS DISTINCT FROM 'cancelled' AS at_close
    FROM (SELECT DISTINCT * FROM shop_order_items) i JOIN dated USING (order_id) JOIN shop_products p USING (product_id) LEFT JOIN closed c USING (order_id)
    WHERE i.quantity <= 100
)
SELECT CAST(month AS DATE) AS month,
    CAST(coalesce(sum(amount) FILTER (at_close), 0) AS DOUBLE) AS reported_revenue,
    CAST(coalesce(sum(amount) FILTER (is_now AND NOT at_close), 0) AS DOUBLE) AS added_revenue,
    CAST(coalesce(sum(amount) FILTER (at_close AND NOT is_now), 0) AS DOUBLE) AS removed_revenue,
    CAST(coalesce(sum(amount) FILTER (is_now), 0) AS DOUBLE) AS current_revenue
FROM lines WHERE is_now OR at_close GROUP BY month
