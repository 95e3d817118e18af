with buyers as (
    select customer_key, ((select max(load_date) from raw_sales) - max(order_date))::int as recency_days,
        count(distinct order_key) as order_count, sum(coalesce(net_price * quantity, 0)) as spend
    from current_sales
    where customer_key is not null and order_date < (select max(load_date) from raw_sales) group by customer_key
)
select *, (1 + 5 * (rank() over (order by recency_days desc) - 1) // count(*) over ())::int as recency_score,
    (1 + 5 * (rank() over (order by order_count) - 1) // count(*) over ())::int as frequency_score,
    (1 + 5 * (rank() over (order by spend) - 1) // count(*) over ())::int as spend_score
from buyers
