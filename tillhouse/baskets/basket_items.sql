-- The distinct products that each order holds in a positive quantity.
select distinct order_key, product_key from current_order_rows where product_key is not null and quantity > 0
