select sha1(concat_ws('_', rate_date, from_currency, to_currency)) as exchange_key,
    * exclude (valid_from, valid_to),
    md5(concat_ws('|', rate_date, hex(from_currency), hex(to_currency), valid_from)) as version_id,
    valid_from, valid_to
from versions_currency_exchange
