-- The repeated, conflicting and null keys of each load.
select '{table}' as table_name, load_date, any_value(if({has_key}, concat_ws('_', {key}), null)) as key_text,
    case when key_text is null then 'null_key' when count(distinct r) = 1 then 'repeat' else 'conflict' end
        as problem,
    count(*) as row_count, count(distinct r) as distinct_rows
from raw_{table} r group by load_date, if({has_key}, row({key}), null)
having count(*) > 1 or key_text is null
