-- Customer ids with their names.
SELECT customer_id, customer_name FROM shop_customers
