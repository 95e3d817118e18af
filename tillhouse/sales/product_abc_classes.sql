with earned as (
    select year(order_date)::int as order_year, currency_code, product_key, product_name,
        sum(net_price * quantity) as revenue
    from current_sales join current_product using (product_key)
    where order_date is not null group by all having revenue > 0
),
running as (
    select *, sum(revenue) over market as overall,
        coalesce(sum(revenue) over (market order by revenue desc, product_key
            rows between unbounded preceding and 1 preceding), 0) as ahead
    from earned window market as (partition by order_year, currency_code)
)
select * exclude (overall, ahead), (ahead + revenue)::double / overall::double as cumulative_share,
    case when ahead < 0.8 * overall then 'A' when ahead < 0.95 * overall then 'B' else 'C' end as abc_class
from running
