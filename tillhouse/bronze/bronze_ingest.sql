select table_name, load_date,
    strftime(load_date, '%Y%m%d') || '/dbo.' || table_name || '.parquet' as copy_path,
    if(load_date is null, 'missing', 'copied') as outcome, row_count, column_count::int as column_count
from source_catalog left join every_loads using (table_name)
where table_schema = 'dbo' and table_type = 'BASE TABLE'
