select product_key, valid_from, valid_to, list_price, count(*) as line_count,
    count(*) filter (unit_price > list_price) as lines_above,
    count(*) filter (unit_price < list_price) as lines_below,
    sum((unit_price - list_price) * coalesce(quantity, 0)) as price_gap
from current_sales join versions_product using (product_key)
where order_date >= valid_from and (valid_to is null or order_date < valid_to)
    and unit_price is not null and list_price is not null
group by all
