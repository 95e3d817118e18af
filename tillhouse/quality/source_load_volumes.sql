select n.table_name, n.load_date, n.row_count, o.row_count as previous_row_count,
    (n.load_date - o.load_date)::int as days_since_previous,
    case when o.row_count is null then 'first' when n.row_count < 0.95 * o.row_count then 'shrunk'
        when n.row_count > 1.25 * o.row_count then 'swollen' else 'usual' end as verdict
from every_loads n left join every_loads o on o.table_name = n.table_name and o.load_date = n.previous_load
