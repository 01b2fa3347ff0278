-- Rows of the four raw inputs.
SELECT (SELECT COUNT(*) FROM shop_customers) AS customers_extracted,
       (SELECT COUNT(*) FROM shop_products) AS products_extracted,
       (SELECT COUNT(*) FROM shop_orders) AS orders_extracted,
       (SELECT COUNT(*) FROM shop_order_items) AS order_items_extracted
