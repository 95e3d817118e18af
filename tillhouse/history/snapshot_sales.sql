select sha1(order_key || '_' || line_number) as sales_key, * exclude (valid_from, valid_to),
    md5(concat_ws('|', order_key, line_number, valid_from)) as version_id, valid_from, valid_to
from versions_sales
