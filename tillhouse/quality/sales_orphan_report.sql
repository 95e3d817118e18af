with pointers as (
    select order_key, net_price * quantity as amount,
        unnest(['customer', 'product', 'store', 'date']) as dimension_name,
        unnest([customer_key::varchar, product_key::varchar, store_key::varchar, order_date::varchar]) as value
    from current_sales
),
targets(dimension_name, value, holders) as (
    select 'customer', customer_key::varchar, 1 from current_customer
    union all select 'product', product_key::varchar, 1 from current_product
    union all select 'store', store_key::varchar, 1 from current_store
    union all select 'date', calendar_date::varchar, count(*) from current_date group by calendar_date
)
select dimension_name,
    case when value is null then 'null_reference' when holders = 1 then 'matched'
        when holders > 1 then 'multiple' else 'unknown' end as outcome,
    count(*) as line_count, count(distinct order_key) as order_count, count(distinct value) as value_count,
    sum(coalesce(amount, 0)) as revenue
from pointers left join targets using (dimension_name, value) group by all
