with cut as (
    select *, try_cast(quantity as tinyint) as small_quantity,
        try_cast(regexp_replace(net_price::varchar, '..$', '') as decimal(9, 2)) as cut_price,
        try_cast(regexp_replace(unit_cost::varchar, '..$', '') as decimal(9, 2)) as cut_cost
    from raw_sales
)
select order_key, line_number, order_date::timestamp as order_date, small_quantity as quantity,
    cut_price as net_price, cut_cost as unit_cost, left(currency_code, 3) as currency_code, load_date,
    if(cut_price <> cut.net_price, 1, 0) + if(cut_cost <> cut.unit_cost, 1, 0)
        + if(length(cut.currency_code) > 3, 1, 0) as truncated_values,
    if(small_quantity is null and cut.quantity is not null, 1, 0)
        + if(cut_price is null and cut.net_price is not null, 1, 0)
        + if(cut_cost is null and cut.unit_cost is not null, 1, 0) as failed_values
from cut
