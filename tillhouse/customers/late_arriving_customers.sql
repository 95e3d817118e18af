select customer_key, min(load_date) as first_sales_load, first_customer_load,
    (first_customer_load - first_sales_load)::int as wait_days,
    count(distinct (order_key, line_number)) filter (load_date < coalesce(first_customer_load, date 'infinity'))
        as waiting_lines
from accepted_sales
left join (select customer_key, min(load_date) as first_customer_load from accepted_customer group by all)
    using (customer_key)
where customer_key is not null group by customer_key, first_customer_load
having first_customer_load is null or first_customer_load > first_sales_load
