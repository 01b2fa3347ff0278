-- The five best-selling products by revenue per category.
WITH valid AS (
    SELECT i.item_id, i.order_id, o.customer_id, o.order_date, o.status, i.product_id,
           p.category, i.quantity, p.unit_price, i.quantity * p.unit_price AS line_total
    FROM shop_order_items i
    JOIN shop_orders o ON i.order_id = o.order_id
    JOIN shop_products p ON i.product_id = p.product_id
    WHERE o.status IS DISTINCT FROM 'cancelled' AND i.quantity <= 100
),
pr AS (
    SELECT v.product_id, CAST(COALESCE(SUM(line_total), 0) AS DOUBLE) AS revenue, CAST(SUM(quantity) AS BIGINT) AS units
    FROM valid v GROUP BY v.product_id
),
ranked AS (
    SELECT p.category, pr.product_id, p.product_name, pr.revenue, pr.units,
           ROW_NUMBER() OVER (PARTITION BY p.category ORDER BY pr.revenue DESC, pr.product_id) AS rank_no
    FROM pr JOIN shop_products p ON pr.product_id = p.product_id
    WHERE p.category IS NOT NULL
)
SELECT category, CAST(rank_no AS INTEGER) AS rank_no, product_id, product_name, revenue, units
FROM ranked WHERE rank_no <= 5
