with lines as (
    select product_key, category_key, quantity,
        count(*) filter (quantity < 0) over category / count(*) over category as category_rate
    from current_sales join current_product using (product_key) where quantity <> 0
    window category as (partition by category_key)
)
select product_key, category_key, coalesce(sum(quantity) filter (quantity > 0), 0)::bigint as sold_units,
    coalesce(-sum(quantity) filter (quantity < 0), 0)::bigint as returned_units, count(*) as line_count,
    count(*) filter (quantity < 0) as return_lines, return_lines / line_count as return_rate, category_rate,
    (return_rate - category_rate) / nullif(sqrt(category_rate * (1 - category_rate) / line_count), 0) as z_score,
    coalesce(return_lines >= 3 and z_score > 3, false) as is_outlier
from lines group by product_key, category_key, category_rate
