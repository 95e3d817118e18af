-- For each rule and load, every value of its column with its row count and whether it offends.
with checked(table_name, load_date, column_name, rule_name, bad_value) as (
    select 'currency_exchange', load_date, 'exchange_rate', 'not_null', exchange_rate::varchar
    from raw_currency_exchange
    union all select 'customer', load_date, 'gender', 'accepted_values', gender from raw_customer
    union all select 'customer', load_date, 'customer_key', unnest(['not_null', 'unique']), customer_key::varchar
    from raw_customer
    union all select 'date', load_date, 'calendar_date', unnest(['not_null', 'unique']), calendar_date::varchar
    from raw_date
    union all select 'orders', load_date, 'order_key', unnest(['not_null', 'unique']), order_key::varchar
    from raw_orders
    union all select 'product', load_date, 'product_key', unnest(['not_null', 'unique']), product_key::varchar
    from raw_product
    union all select 'store', load_date, 'store_key', unnest(['not_null', 'unique']), store_key::varchar
    from raw_store
    union all select 'order_rows', load_date, unnest(['order_key', 'line_number', 'quantity']), 'not_null',
        unnest([order_key, line_number, quantity])::varchar from raw_order_rows
    union all select 'sales', load_date, unnest(['order_key', 'line_number', 'quantity']), 'not_null',
        unnest([order_key, line_number, quantity])::varchar from raw_sales
)
select *, count(*) as row_count,
    case rule_name when 'not_null' then bad_value is null
        when 'unique' then bad_value is not null and count(*) > 1
        else bad_value not in ('male', 'female') end as offends
from checked group by table_name, load_date, column_name, rule_name, bad_value
