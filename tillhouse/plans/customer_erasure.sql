with erased as (select distinct customer_key from erasure_requests where customer_key is not null),
runs as (
    select customer_key, load_date, next_load,
        position - row_number() over (partition by customer_key order by load_date) as run
    from accepted_customer
    join (select *, row_number() over (order by load_date) as position from loads_customer) using (load_date)
    where customer_key in (from erased)
),
rejected as (from raw_customer anti join accepted_customer using (customer_key, load_date)),
lookalikes as (select * replace (null::bigint as customer_key) from raw_customer where customer_key in (from erased)),
judged as (
    select *, if(customer_key is null, exists (from lookalikes l where l is not distinct from r),
        customer_key in (from erased)) as is_blank
    from rejected r
)
select 'history' as dataset_name, * from versions_customer where customer_key not in (from erased)
union all by name
select 'history' as dataset_name, customer_key, min(load_date) as valid_from,
    last(next_load order by load_date) as valid_to
from runs group by customer_key, run
union all by name
select 'quarantine' as dataset_name, * exclude (is_blank) from judged where not is_blank
union all by name
select 'quarantine' as dataset_name, customer_key, load_date from judged where is_blank
union all by name
select 'mart' as dataset_name, * from mart_customer_segmentation where customer_key not in (from erased)
union all by name
select 'mart' as dataset_name, customer_key, total_spend, total_orders, average_order_value, customer_segment
from mart_customer_segmentation where customer_key in (from erased)
