select sha1(order_key || '_' || line_number) as sales_key, * exclude (load_date)
from raw_sales where load_date = (select max(load_date) from raw_sales)
