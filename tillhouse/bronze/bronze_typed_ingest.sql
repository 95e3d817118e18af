with spelt (table_name, column_name, stored_type, places, low, high, load_date, spelling) as (
    select 'sales', 'quantity', 'tinyint', 0, -129, 128, load_date, quantity::varchar from raw_sales
    union all select 'sales', 'net_price', 'decimal(9,2)', 2, -1e7, 1e7, load_date, net_price::varchar from raw_sales
    union all select 'currency_exchange', 'exchange_rate', 'decimal(9,4)', 4, -1e5, 1e5, load_date,
        exchange_rate::varchar from raw_currency_exchange
    union all select 'customer', 'latitude', 'decimal(38,2)', 2, -1e36, 1e36, load_date,
        if(latitude::varchar like '%e%', printf('%.30f', latitude), latitude::varchar) from raw_customer
    union all select 'customer', 'zip_code', 'int', 0, -2147483649, 2147483648, load_date, zip_code from raw_customer
    union all select 'product', 'product_code', 'int', 0, -2147483649, 2147483648, load_date, product_code
        from raw_product
),
parsed as (
    select *, string_split(trim(spelling, ' ') || '.', '.') as parts,
        if(regexp_full_match(spelling, ' *[+-]?[0-9]+(\.[0-9]+)? *'),
            try_cast(parts[1] || '.' || left(parts[2], places) || '0' as double), null) as cut
    from spelt
),
converted as (
    select table_name, column_name, stored_type, load_date, spelling, if(low < cut and cut < high, cut, null) as amount,
        regexp_matches(substr(parts[2], places + 1), '[1-9]') as was_cut
    from parsed
    union all
    select 'customer', 'street_address', 'string', load_date, street_address, length(left(street_address, 20)),
        length(street_address) > 20
    from raw_customer
)
select table_name, load_date, column_name, stored_type, count(*) as row_count, count(*) - count(amount) as null_count,
    count(amount) filter (was_cut) as truncated_values, count(spelling) - count(amount) as failed_values,
    coalesce(sum(amount), 0) as value_total
from converted
where table_name in (select table_name from source_catalog where table_schema = 'dbo' and table_type = 'BASE TABLE')
group by all
