with segments as (
    select load_date, customer_key,
        if(percent_rank() over (partition by load_date order by sum(net_price * quantity) desc nulls last) <= 0.10,
            'Top 10%', 'Standard') as segment
    from accepted_sales group by load_date, customer_key
),
earlier as (select next_load as load_date, customer_key, segment from segments join loads_sales using (load_date))
select load_date, coalesce(o.segment, 'Absent') as from_segment, coalesce(n.segment, 'Absent') as to_segment,
    count(*) as customer_count
from segments n full join earlier o using (load_date, customer_key)
where customer_key is not null and load_date > (select min(load_date) from raw_sales) group by all
