with first_seen as (
    select * from accepted_sales qualify load_date = min(load_date) over (partition by order_key, line_number)
),
arrivals as (
    select store_key, load_date - order_date as waited,
        (select count(*)::int from loads_sales l where l.load_date > s.order_date and l.load_date < s.load_date)
            as missed_loads
    from first_seen s where order_date < load_date and load_date > (select min(load_date) from raw_sales)
)
select store_key, missed_loads, count(*) as line_count, max(waited)::int as longest_wait_days,
    count(*) / sum(count(*)) over (partition by store_key) as line_share
from arrivals group by store_key, missed_loads
