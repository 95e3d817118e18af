with buyers as (
    select customer_key, sum(net_price * quantity) as total_spend, count(distinct order_key) as total_orders,
        percent_rank() over (order by total_spend desc nulls last) as percentile
    from current_sales group by customer_key
)
select customer_key, gender, age, continent, country, state_code, total_spend, total_orders,
    (sign(total_spend) * ((abs(total_spend * 10000)::hugeint + 50 * total_orders) // (100 * total_orders)))
        ::decimal(34, 0) * 0.01 as average_order_value,
    if(percentile <= 0.10, 'Top 10%', 'Standard') as customer_segment
from buyers join versions_customer using (customer_key) where valid_to is null
