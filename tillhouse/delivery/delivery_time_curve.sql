with waits as (
    select store_key, coalesce(delivery_date, (select max(load_date) - 1 from raw_orders)) - order_date as days,
        count(*) as orders, count(delivery_date) as delivered_orders
    from current_orders group by all
),
steps as (
    select d.store_key, d.days::int as days, sum(w.orders)::bigint as waiting_orders, d.delivered_orders
    from waits d join waits w on w.store_key = d.store_key and w.days >= d.days
    where d.days >= 0 and d.delivered_orders > 0 group by all
)
select *, 1 - product(1 - delivered_orders / waiting_orders) over (partition by store_key order by days)
    as delivered_share
from steps
