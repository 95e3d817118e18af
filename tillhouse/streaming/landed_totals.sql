-- The control totals of the order details, once all of them have landed.
select load_date, count(*) as row_count, count(distinct r) as distinct_rows,
    sum(coalesce(quantity, 0))::bigint as total_quantity, sum(coalesce(net_price * quantity, 0)) as total_amount
from raw_order_rows r group by load_date
