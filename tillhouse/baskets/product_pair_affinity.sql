with items as (
    select *, count(*) over (partition by product_key) as holders,
        (select count(distinct order_key) from basket_items) as baskets
    from basket_items
)
select a.product_key as product_a, b.product_key as product_b, count(*) as pair_orders,
    pair_orders / a.baskets as support, pair_orders / a.holders as confidence_a_to_b,
    pair_orders / b.holders as confidence_b_to_a, pair_orders * a.baskets / (a.holders * b.holders) as lift
from items a join items b on a.order_key = b.order_key and a.product_key < b.product_key
group by product_a, product_b, a.holders, b.holders, a.baskets having pair_orders >= 3
