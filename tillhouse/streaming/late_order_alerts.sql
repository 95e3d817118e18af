-- One alert per order, from the first load that shows it late.
select order_key, load_date as alert_date, max(coalesce(delivery_date, load_date) - order_date)::int as waiting_days,
    bool_or(delivery_date is null) as undelivered
from raw_orders where order_key is not null and coalesce(delivery_date, load_date) - order_date > 7
group by order_key, load_date qualify load_date = min(load_date) over (partition by order_key)
