with store_days as (
    select store_key, unnest((select list(distinct calendar_date) from "current_date")) as calendar_date
    from current_store
)
select d.store_key, calendar_date, count(order_key) as open_orders,
    count(*) filter (calendar_date - order_date > 7) as overdue_orders
from store_days d left join current_orders o on o.store_key = d.store_key
    and order_date <= calendar_date and coalesce(delivery_date, date 'infinity') > calendar_date
where calendar_date < (select max(load_date) from raw_orders) group by all
