with earlier as (
    select s.* replace (next_load as load_date) from accepted_sales s join loads_sales using (load_date)
    where next_load is not null
),
compared as (
    select order_key, line_number, load_date,
        case when o.order_key is null then 'insert' when n.order_key is null then 'delete' else 'update' end
            as change_type,
        concat_ws(',',
            if(o.order_date is distinct from n.order_date, 'order_date', null),
            if(o.delivery_date is distinct from n.delivery_date, 'delivery_date', null),
            if(o.customer_key is distinct from n.customer_key, 'customer_key', null),
            if(o.store_key is distinct from n.store_key, 'store_key', null),
            if(o.product_key is distinct from n.product_key, 'product_key', null),
            if(o.quantity is distinct from n.quantity, 'quantity', null),
            if(o.unit_price is distinct from n.unit_price, 'unit_price', null),
            if(o.net_price is distinct from n.net_price, 'net_price', null),
            if(o.unit_cost is distinct from n.unit_cost, 'unit_cost', null),
            if(o.currency_code is distinct from n.currency_code, 'currency_code', null),
            if(o.exchange_rate is distinct from n.exchange_rate, 'exchange_rate', null)) as changed_columns,
        coalesce(n.quantity::bigint, 0) - coalesce(o.quantity, 0) as quantity_delta,
        (coalesce(n.net_price * n.quantity, 0) - coalesce(o.net_price * o.quantity, 0))::decimal(38, 4)
            as revenue_delta
    from accepted_sales n full join earlier o using (order_key, line_number, load_date)
)
select * replace (if(change_type = 'update', changed_columns, null) as changed_columns)
from compared where change_type <> 'update' or changed_columns <> ''
