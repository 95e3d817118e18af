with earned as (
    select year(order_date)::int as order_year, category_key, currency_code, product_key, product_name,
        sum(quantity)::bigint as total_quantity, sum((net_price - unit_cost) * quantity) as margin
    from current_sales join current_product using (product_key)
    where order_date is not null and quantity is not null and net_price is not null and unit_cost is not null
    group by all
)
select order_year, category_key, currency_code,
    (row_number() over (partition by order_year, category_key, currency_code order by margin desc, product_key))
        ::int as margin_rank,
    product_key, product_name, total_quantity, margin
from earned qualify margin_rank <= 10
