-- Amounts are whole ten-thousandths until the end, so that quotients round exactly.
with yearly as (
    select year(order_date)::int as order_year, row(category_key, currency_code) as market, product_key,
        sum(quantity) as units, (10000 * sum(net_price * quantity))::hugeint as amount
    from current_sales left join current_product using (product_key)
    where order_date is not null and quantity > 0 and net_price >= 0 group by all
),
totals as (
    select order_year + later as order_year, market, sum(amount * later) as previous_revenue,
        sum(amount * (1 - later)) as revenue
    from (select *, unnest([0, 1]) as later from yearly) group by 1, 2
),
kept as (
    select n.order_year, n.market, sum(o.amount) as earlier, sum(n.amount) as later,
        sum((2 * o.amount * n.units + o.units) // (2 * o.units)) as at_old_prices,
        (2 * sum(o.amount) * sum(n.units) + sum(o.units)) // (2 * sum(o.units)) as at_old_mix
    from yearly n join yearly o
        on o.order_year = n.order_year - 1 and o.market = n.market and o.product_key is not distinct from n.product_key
    group by all
),
effects as (
    select n.order_year, n.market, previous_revenue, revenue,
        coalesce(at_old_mix - earlier, 0) as volume_effect, coalesce(at_old_prices - at_old_mix, 0) as mix_effect,
        coalesce(later - at_old_prices, 0) as price_effect,
        revenue - previous_revenue - volume_effect - mix_effect - price_effect as range_effect
    from totals n left join kept k on k.order_year = n.order_year and k.market = n.market
    where n.order_year in (select order_year from yearly intersect select order_year + 1 from yearly)
)
select order_year, market[1] as category_key, market[2] as currency_code,
    columns(* exclude (order_year, market))::decimal(33, 0) * 0.0001
from effects
