with lines as (
    select order_key, line_number,
        case when s.order_key is null then 'missing_in_sales' when r.order_key is null then 'missing_in_order_rows'
            when h.order_key is null then 'missing_header' else 'mismatch' end as problem,
        concat_ws(',',
            if(s.order_date is distinct from h.order_date, 'order_date', null),
            if(s.delivery_date is distinct from h.delivery_date, 'delivery_date', null),
            if(s.customer_key is distinct from h.customer_key, 'customer_key', null),
            if(s.store_key is distinct from h.store_key, 'store_key', null),
            if(s.product_key is distinct from r.product_key, 'product_key', null),
            if(s.quantity is distinct from r.quantity, 'quantity', null),
            if(s.unit_price is distinct from r.unit_price, 'unit_price', null),
            if(s.net_price is distinct from r.net_price, 'net_price', null),
            if(s.unit_cost is distinct from r.unit_cost, 'unit_cost', null),
            if(s.currency_code is distinct from h.currency_code, 'currency_code', null)) as differing
    from current_sales s full join current_order_rows r using (order_key, line_number)
    left join current_orders h using (order_key)
)
select order_key, line_number, problem, if(problem = 'mismatch', differing, null) as differing_columns
from lines where problem <> 'mismatch' or differing <> ''
union all
select order_key, null, 'no_lines', null from current_orders anti join lines using (order_key)
