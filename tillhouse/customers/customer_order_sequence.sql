select order_key, customer_key, order_date, row_number() over w as order_number,
    (order_date - lag(order_date) over w)::int as days_since_previous, coalesce(amount, 0) as order_value,
    sum(coalesce(amount, 0)) over w as running_spend
from current_orders
left join (select order_key, sum(net_price * quantity) as amount from current_order_rows group by all) using (order_key)
where customer_key is not null and order_date is not null
window w as (partition by customer_key order by order_date, order_key)
