with totals as (
    select calendar_year, month_name, month_number, store_key, store_code, country_name,
        category_key, category_name, brand, product_name, currency_code,
        count(distinct order_key) as total_orders, sum(quantity)::bigint as total_quantity,
        sum(net_price * quantity) as total_revenue, sum(unit_cost * quantity) as total_cost,
        sum(quantity * (net_price - unit_cost)) as total_margin
    from current_sales join current_product using (product_key) join current_store using (store_key)
    join "current_date" on order_date = calendar_date
    group by all
)
select *,
    (sign(total_margin) * sign(total_revenue)
        * ((20000 * abs(total_margin * 10000) + abs(total_revenue * 10000))::hugeint
            // nullif(abs(total_revenue * 20000)::hugeint, 0)))::decimal(34, 0) * 0.01 as margin_rate
from totals
