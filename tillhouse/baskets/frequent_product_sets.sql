with recursive total as (select count(distinct order_key) as baskets from basket_items),
found(order_key, products) as (
    select order_key, [product_key] from basket_items
    union all
    select order_key, list_append(products, product_key) from found join basket_items using (order_key)
    where len(products) < 4 and product_key > products[-1]
    qualify count(*) over (partition by products, product_key) >= greatest(3, (select baskets from total) / 1000)
)
select array_to_string(products, ',') as product_keys, len(products)::int as set_size, count(*) as order_count,
    count(*) / (select baskets from total) as support
from found where len(products) > 1 group by products
