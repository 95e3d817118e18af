with whole_orders as (
    select store_key, order_date,
        if(bool_and(delivery_date is not null), max(delivery_date) - order_date, null)::int as took
    from current_sales where store_key is not null and order_date is not null
    group by order_key, store_key, order_date
)
select store_key, date_trunc('month', order_date)::date as order_month, count(*) as order_count,
    count(took) as delivered_orders, count(*) filter (took > 7) as late_orders,
    100 * late_orders / nullif(delivered_orders, 0) as late_percentage,
    list(took order by took nulls last)[(delivered_orders + 1) // 2] as median_days,
    list(took order by took nulls last)[(9 * delivered_orders + 9) // 10] as p90_days
from whole_orders group by store_key, order_month
