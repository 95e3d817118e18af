-- Every distinct order detail with every distinct header of its order and load.
select order_key, line_number, order_date, delivery_date, customer_key, store_key, product_key, quantity,
    unit_price, net_price, unit_cost, currency_code, load_date
from (select distinct * from raw_order_rows where line_number is not null)
join (select distinct * from raw_orders) using (order_key, load_date)
