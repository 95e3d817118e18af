with daily as (
    select store_key, order_date, count(*) as order_count from current_orders
    where store_key is not null and order_date is not null group by all
),
baselines as (
    select d.store_key, d.order_date, d.order_count, coalesce(b.order_count, 0) as earlier
    from (select *, order_date - unnest(range(1, 29))::int as earlier_date from daily) d
    left join daily b on b.store_key = d.store_key and b.order_date = d.earlier_date
)
select store_key, order_date, order_count, avg(earlier) as baseline_mean,
    if(min(earlier) < max(earlier), (order_count - avg(earlier)) / stddev_pop(earlier), null) as z_score,
    coalesce(order_count >= 5 and z_score > 3 + 1e-12, false) as is_spike
from baselines group by store_key, order_date, order_count
