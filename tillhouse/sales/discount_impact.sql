select category_key, currency_code,
    case when 4 * (unit_price - net_price) > unit_price then 'high'
        when 10 * (unit_price - net_price) > unit_price then 'medium'
        when net_price < unit_price then 'low' when net_price = unit_price then 'none' else 'markup' end
        as discount_band,
    count(*) as line_count, sum(unit_price * quantity) as list_revenue,
    sum((unit_price - net_price) * quantity) as discount_amount, sum((net_price - unit_cost) * quantity) as margin
from current_sales join current_product using (product_key)
where unit_price > 0 and net_price is not null and quantity is not null group by all
