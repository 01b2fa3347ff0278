-- Each product's three biggest customers by revenue.
WITH valid AS (
    SELECT i.item_id, i.order_id, o.customer_id, o.order_date, o.status, i.product_id,
           p.category, i.quantity, p.unit_price, i.quantity * p.unit_price AS line_total
    FROM shop_order_items i
    JOIN shop_orders o ON i.order_id = o.order_id
    JOIN shop_products p ON i.product_id = p.product_id
    WHERE o.status IS DISTINCT FROM 'cancelled' AND i.quantity <= 100
),
pc AS (
    SELECT product_id, customer_id, CAST(COALESCE(SUM(line_total), 0) AS DOUBLE) AS revenue, CAST(SUM(quantity) AS BIGINT) AS units
    FROM valid WHERE customer_id IS NOT NULL GROUP BY product_id, customer_id
),
ranked AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY revenue DESC, customer_id) AS rank_no FROM pc)
SELECT product_id, CAST(rank_no AS INTEGER) AS rank_no, customer_id, revenue, units FROM ranked WHERE rank_no <= 3
