-- Per customer revenue in each catalogue category, the rest apart.
WITH valid AS (
    SELECT i.item_id, i.order_id, o.customer_id, o.order_date, o.status, i.product_id,
           p.category, i.quantity, p.unit_price, i.quantity * p.unit_price AS line_total
    FROM shop_order_items i
    JOIN shop_orders o ON i.order_id = o.order_id
    JOIN shop_products p ON i.product_id = p.product_id
    WHERE o.status IS DISTINCT FROM 'cancelled' AND i.quantity <= 100
)
SELECT customer_id,
       CAST(COALESCE(SUM(line_total) FILTER (WHERE category = 'Electronics'), 0) AS DOUBLE) AS electronics,
       CAST(COALESCE(SUM(line_total) FILTER (WHERE category = 'Home & Kitchen'), 0) AS DOUBLE) AS home_kitchen,
       CAST(COALESCE(SUM(line_total) FILTER (WHERE category = 'Books'), 0) AS DOUBLE) AS books,
       CAST(COALESCE(SUM(line_total) FILTER (WHERE category = 'Toys & Games'), 0) AS DOUBLE) AS toys_games,
       CAST(COALESCE(SUM(line_total) FILTER (WHERE category = 'Beauty'), 0) AS DOUBLE) AS beauty,
       CAST(COALESCE(SUM(line_total) FILTER (WHERE category = 'Sports'), 0) AS DOUBLE) AS sports,
       CAST(COALESCE(SUM(line_total) FILTER (WHERE category = 'Groceries'), 0) AS DOUBLE) AS groceries,
       CAST(COALESCE(SUM(line_total) FILTER (WHERE category = 'Garden'), 0) AS DOUBLE) AS garden,
       CAST(COALESCE(SUM(line_total) FILTER (WHERE category IS NULL OR category NOT IN ('Electronics', 'Home & Kitchen', 'Books', 'Toys & Games', 'Beauty', 'Sports', 'Groceries', 'Garden')), 0) AS DOUBLE) AS other_revenue
FROM valid WHERE customer_id IS NOT NULL GROUP BY customer_id
