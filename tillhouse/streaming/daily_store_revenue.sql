-- Daily totals over the newest state of every sales line.
with newest as (select order_key, line_number, max(load_date) as load_date from raw_sales group by all)
select order_date, store_key, currency_code, count(*) as line_count, count(distinct order_key) as order_count,
    sum(coalesce(net_price * quantity, 0)) as revenue
from accepted_sales join newest using (order_key, line_number, load_date) group by all
