select case when grouping(order_year) = 1 then 'total' when grouping(month_number) = 1 then 'year'
        when grouping(store_key) = 1 then 'month' when grouping(category_key) = 1 then 'store'
        else 'category' end as level_name,
    currency_code, order_year, month_number, store_key, category_key, count(distinct order_key) as total_orders,
    sum(coalesce(net_price * quantity, 0)) as revenue,
    sum(coalesce((net_price - unit_cost) * quantity, 0)) as margin
from (select *, year(order_date)::int as order_year, month(order_date)::int as month_number from current_sales)
join current_product using (product_key)
where order_date is not null
group by currency_code, rollup (order_year, month_number, store_key, category_key)
