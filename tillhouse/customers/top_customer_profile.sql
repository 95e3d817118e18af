select customer_segment, dimension_name, dimension_value, count(*) as customer_count,
    count(*) / sum(count(*)) over (partition by customer_segment, dimension_name) as customer_share,
    sum(spend) as total_spend, sum(orders)::bigint as total_orders, sum(spend) / sum(orders) as average_order_value
from (
    select customer_segment, coalesce(total_spend, 0) as spend, total_orders as orders,
        unnest(['gender', 'age_band', 'continent', 'country']) as dimension_name,
        unnest([gender, (floor(age / 10) * 10)::bigint::varchar, continent, country]) as dimension_value
    from mart_customer_segmentation
) group by customer_segment, dimension_name, dimension_value
