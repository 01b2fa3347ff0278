WITH state AS (
    SELECT order_id, max_by(struct_pack(customer_id, order_date, status), ingested_at) AS s FROM shop_orders GROUP BY order_id
),
items AS (SELECT DISTINCT * FROM shop_order_items),
customers AS (SELECT DISTINCT customer_id FROM shop_customers WHERE customer_name IS NOT NULL)
SELECT i.item_id, i.order_id, s.customer_id, i.product_id, s.order_date, s.status, p.category, i.quantity, p.unit_price,
    i.quantity * p.unit_price AS line_total
FROM items i JOIN state USING (order_id) JOIN shop_products p USING (product_id) JOIN customers c ON c.customer_id = s.customer_id
WHERE s.order_date IS NOT NULL AND s.status IN ('completed', 'shipped', 'processing')
    AND p.category IS NOT NULL AND p.unit_price > 0 AND i.quantity BETWEEN 1 AND 100
