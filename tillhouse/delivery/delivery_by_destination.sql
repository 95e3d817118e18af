select year(order_date)::int as order_year, store_key, country as destination_country, country_code as store_country,
    count(*) as delivered_orders, count(*) filter (delivery_date - order_date > 7) as late_orders,
    avg(delivery_date - order_date) as average_days, 100 * late_orders / delivered_orders as late_percentage
from current_orders join current_store using (store_key) left join current_customer using (customer_key)
where order_date is not null and delivery_date is not null group by 1, 2, 3, 4
