with priced as (
    select s.*, category_key, if(currency_code = 'USD', 1, r.exchange_rate) as rate
    from current_sales s join current_product using (product_key) join current_store using (store_key)
    asof left join (select * from current_currency_exchange where to_currency = 'USD' and exchange_rate > 0) r
        on currency_code = from_currency and order_date >= rate_date
    where order_date is not null
)
select date_trunc('month', order_date)::date as order_month, store_key, category_key, count(*) as line_count,
    count(*) filter (rate is null) as unconverted_lines,
    sum(net_price * quantity * rate)::double as revenue_usd, sum(unit_cost * quantity * rate)::double as cost_usd,
    sum((net_price - unit_cost) * quantity * rate)::double as margin_usd
from priced group by all
