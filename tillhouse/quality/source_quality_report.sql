select table_name, load_date, column_name, rule_name, sum(row_count)::bigint as checked_rows,
    sum(if(offends, if(rule_name = 'not_null', row_count, 1), 0))::bigint as failures, failures = 0 as passed
from rule_tallies group by table_name, load_date, column_name, rule_name
