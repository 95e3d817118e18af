select table_name, 'latest' as policy_name, load_date, load_date as visible_load, row_count from every_loads
union all
select table_name, 'first', load_date, first_value(load_date) over w, first_value(row_count) over w
from every_loads window w as (partition by table_name order by load_date)
