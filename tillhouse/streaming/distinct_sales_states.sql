-- Every state that a sales line with a whole key has been in.
select distinct * exclude (load_date) from raw_sales where order_key is not null and line_number is not null
