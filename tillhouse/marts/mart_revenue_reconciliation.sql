-- The revenue that is left after each step of building the mart.
with remaining(step, currency_code, amount) as (
    select 0, currency_code, net_price * quantity from raw_sales
    where load_date = (select max(load_date) from raw_sales)
    union all select 1, currency_code, net_price * quantity from current_sales
    union all select 2, currency_code, net_price * quantity from current_sales
    join current_product using (product_key)
    union all select 3, currency_code, net_price * quantity from current_sales
    join current_product using (product_key) join current_store using (store_key)
    union all select 4, currency_code, net_price * quantity from current_sales
    join current_product using (product_key) join current_store using (store_key)
    where order_date in (select calendar_date from "current_date")
    union all select 5, currency_code, total_revenue from mart_sales_performance
),
totals as (select step, currency_code, coalesce(sum(amount), 0) as amount from remaining group by all)
select currency_code, sum(if(step = 0, amount, 0)) as extracted,
    sum(case step when 0 then amount when 1 then -amount else 0 end) as screened_out,
    sum(case step when 1 then amount when 2 then -amount else 0 end) as without_product,
    sum(case step when 2 then amount when 3 then -amount else 0 end) as without_store,
    sum(case step when 3 then amount when 4 then -amount else 0 end) as without_date,
    sum(case step when 5 then amount when 4 then -amount else 0 end) as counted_again,
    sum(if(step = 5, amount, 0)) as reported, 0::decimal(38, 4) as unexplained
from totals group by currency_code
