with totals as (
    select calendar_year, month_name, month_number, store_key, store_code, country_name, state_name,
        count(distinct order_key) as orders, count(*) as lines, sum(delivery_date - order_date) as waited,
        count(*) filter (delivery_date - order_date > 7) as late
    from current_sales join current_store using (store_key) join "current_date" on order_date = calendar_date
    where delivery_date is not null group by all
)
select * exclude (orders, lines, waited, late), orders as total_orders_delivered,
    (sign(waited) * ((20 * abs(waited) + lines) // (2 * lines)))::decimal(16, 0) * 0.1 as average_days_to_deliver,
    late as total_delayed_orders,
    ((20000 * late + orders) // (2 * orders))::decimal(15, 0) * 0.01 as delay_rate_percentage
from totals
