with lines as (
    select sub_category_key, quantity, (net_price * 10000)::hugeint as paid, (unit_price * 10000)::hugeint as asked,
        1 - paid / asked as discount, row(paid // gcd(paid, asked), asked // gcd(paid, asked)) as fraction
    from current_sales join current_product using (product_key)
    where quantity > 0 and net_price > 0 and net_price <= unit_price
)
select sub_category_key, count(*) as line_count, avg(discount) as mean_discount, avg(quantity) as mean_quantity,
    if(count(distinct fraction) > 1, regr_intercept(quantity, discount), null) as intercept,
    if(count(distinct fraction) > 1, regr_slope(quantity, discount), null) as slope
from lines group by sub_category_key
