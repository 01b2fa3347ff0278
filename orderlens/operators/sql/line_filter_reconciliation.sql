-- Every order line accounted for: missing orders and products, dropped pairings, valid.
WITH
o AS (SELECT order_id, COUNT(*) AS n, COUNT(*) FILTER (WHERE status = 'cancelled') AS nc FROM shop_orders GROUP BY order_id),
p AS (SELECT product_id, COUNT(*) AS n FROM shop_products WHERE product_id IS NOT NULL GROUP BY product_id),
l AS (
    SELECT i.quantity, o.n AS on_, o.nc, p.n AS pn
    FROM shop_order_items i LEFT JOIN o ON i.order_id = o.order_id LEFT JOIN p ON i.product_id = p.product_id
)
SELECT COUNT(*) AS input_lines,
       COUNT(*) FILTER (WHERE on_ IS NULL) AS without_order,
       COUNT(*) FILTER (WHERE on_ IS NOT NULL AND pn IS NULL) AS without_product,
       CAST(COALESCE(SUM(on_ * pn), 0) AS BIGINT) AS paired,
       CAST(COALESCE(SUM(nc * pn), 0) AS BIGINT) AS dropped_status,
       CAST(COALESCE(SUM(CASE WHEN quantity IS NULL OR quantity > 100 THEN (on_ - nc) * pn ELSE 0 END), 0) AS BIGINT) AS dropped_quantity,
       CAST(COALESCE(SUM(on_ * pn), 0) - COALESCE(SUM(nc * pn), 0)
            - COALESCE(SUM(CASE WHEN quantity IS NULL OR quantity > 100 THEN (on_ - nc) * pn ELSE 0 END), 0) AS BIGINT) AS valid
FROM l
