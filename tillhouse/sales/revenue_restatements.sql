with sides as (
    select l.load_date, date_trunc('month', order_date)::date as order_month, currency_code,
        s.load_date = l.load_date as is_new, coalesce(net_price * quantity, 0) as amount
    from loads_sales l join accepted_sales s on s.load_date in (l.load_date, l.previous_load)
    where last_day(order_date) < previous_load
)
select load_date, order_month, currency_code, sum(if(is_new, 0, amount)) as previous_revenue,
    sum(if(is_new, amount, 0)) as revenue, revenue - previous_revenue as revenue_change,
    count(*) filter (not is_new) as previous_line_count, count(*) filter (is_new) as line_count
from sides group by load_date, order_month, currency_code
having revenue <> previous_revenue or line_count <> previous_line_count
