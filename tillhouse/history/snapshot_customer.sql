select * exclude (valid_from, valid_to), md5(customer_key || '|' || valid_from) as version_id, valid_from, valid_to
from versions_customer
