-- Each load with its size and its neighbours.
select '{table}' as table_name, load_date, count(*) as row_count,
    (select count(*) - 1 from (describe raw_{table})) as column_count,
    lag(load_date) over (order by load_date) as previous_load,
    lead(load_date) over (order by load_date) as next_load
from raw_{table} group by load_date
