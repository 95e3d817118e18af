with steps as (
    select *, row(customer_key, store_key, order_date, delivery_date, currency_code) as state,
        lag(state) over (partition by order_key order by load_date) as earlier
    from accepted_orders
)
select * exclude (load_date, state, earlier), min(load_date) over w as first_seen, load_date as last_seen,
    load_date < (select max(load_date) from raw_orders) as is_deleted,
    (count(*) filter (earlier <> state) over w)::int as update_count
from steps window w as (partition by order_key)
qualify load_date = max(load_date) over w
