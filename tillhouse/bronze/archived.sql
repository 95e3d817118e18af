-- Each load's size, and for an expired one the distinct rows that it is the first to hold.
with counted as (
    select load_date, content, count(*) as times, load_date = min(load_date) over (partition by content) as is_new
    from (select load_date, row(*columns(* exclude (load_date))) as content from raw_{table})
    group by load_date, content
)
select '{table}' as table_name, load_date,
    if(load_date < max(load_date) over () - 30, 'archive', 'folder') as stored_in,
    sum(times)::bigint as row_count, count(*) as distinct_rows,
    if(stored_in = 'archive', count(*) filter (is_new), null) as added_rows
from counted group by load_date
