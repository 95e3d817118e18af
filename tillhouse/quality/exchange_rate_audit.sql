select order_key, line_number, currency_code, s.exchange_rate as line_rate, rate_date,
    r.exchange_rate as expected_rate,
    case when expected_rate is null then 'no_reference' when line_rate is null then 'missing'
        when 100 * abs(line_rate::decimal(30, 6) - expected_rate) > expected_rate then 'deviates' end as problem
from current_sales s
asof left join (select * from current_currency_exchange where from_currency = 'USD' and exchange_rate > 0) r
    on currency_code = to_currency and order_date >= rate_date
where problem is not null
