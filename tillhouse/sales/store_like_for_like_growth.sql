with lines as (
    select store_key, currency_code, years_ago, coalesce(net_price * quantity, 0) as amount,
        (date_trunc('month', order_date) + to_years(years_ago))::date as order_month,
        open_date <= order_month - interval 1 year
            and (close_date is null or close_date >= order_month + interval 1 month) as comparable
    from (select *, unnest([0, 1]) as years_ago from current_sales) left join current_store using (store_key)
    where order_date is not null
)
select order_month, currency_code, sum(amount) filter (years_ago = 0) as revenue,
    sum(amount) filter (years_ago = 1) as previous_revenue,
    count(distinct store_key) filter (comparable) as comparable_stores,
    coalesce(sum(amount) filter (comparable and years_ago = 0), 0) as comparable_revenue,
    coalesce(sum(amount) filter (comparable and years_ago = 1), 0) as comparable_previous_revenue,
    (revenue - previous_revenue)::double / nullif(abs(previous_revenue), 0)::double as total_growth,
    (comparable_revenue - comparable_previous_revenue)::double
        / nullif(abs(comparable_previous_revenue), 0)::double as like_for_like_growth
from lines group by order_month, currency_code having count(distinct years_ago) = 2
