with recursive ties as (
    select a.product_key, b.product_key as partner, count(*) as weight
    from basket_items a join basket_items b on a.order_key = b.order_key and a.product_key <> b.product_key
    group by all
),
products as (
    select product_key, count(*) as partner_count, sum(weight)::bigint as strength, count(*) over () as n
    from ties group by product_key
),
walk(step, product_key, centrality) as (
    select 0, product_key, 1 / n from products
    union all
    select step + 1, partner, 0.15::double / n + 0.85 * sum(centrality * weight / strength)
    from walk join ties using (product_key) join products using (product_key)
    where step < 20 group by step, partner, n
)
select product_key, partner_count, strength, centrality from products join walk using (product_key) where step = 20
