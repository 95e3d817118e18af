with monthly as (
    select store_key, currency_code, date_trunc('month', order_date)::date as order_month,
        sum(coalesce(net_price * quantity, 0)) as revenue
    from current_sales where store_key is not null and order_date is not null group by all
)
select n.*, (n.revenue - m.revenue)::double / nullif(abs(m.revenue), 0) as month_growth,
    (n.revenue - y.revenue)::double / nullif(abs(y.revenue), 0) as year_growth,
    sum(n.revenue) over (partition by n.store_key, n.currency_code, year(n.order_month) order by n.order_month)
        as year_to_date
from monthly n
left join monthly m on m.store_key = n.store_key and m.currency_code is not distinct from n.currency_code
    and m.order_month = n.order_month - interval 1 month
left join monthly y on y.store_key = n.store_key and y.currency_code is not distinct from n.currency_code
    and y.order_month = n.order_month - interval 1 year
