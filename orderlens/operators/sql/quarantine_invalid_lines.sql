-- Every order line with the first reason it fails.
WITH d AS (
    SELECT item_id, order_id, product_id, quantity,
           ROW_NUMBER() OVER (PARTITION BY item_id, order_id, product_id, quantity, ingested_at) AS k
    FROM shop_order_items
)
SELECT item_id, order_id, product_id, quantity,
       CASE WHEN k > 1 THEN 'duplicate'
            WHEN order_id IS NULL OR order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL) THEN 'unknown_order'
            WHEN product_id IS NULL THEN 'missing_product'
            WHEN product_id NOT IN (SELECT product_id FROM shop_products WHERE product_id IS NOT NULL) THEN 'unknown_product'
            WHEN quantity IS NULL THEN 'missing_quantity'
            WHEN quantity <= 0 THEN 'non_positive_quantity'
            WHEN quantity > 100 THEN 'over_cap' END AS reason
FROM d
