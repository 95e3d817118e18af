with versions as (
    select *, if(valid_from = min(valid_from) over (partition by customer_key), date '-infinity', valid_from)
        as covers_from
    from versions_customer
)
select order_key, line_number, s.customer_key, order_date,
    case when valid_from is null then 'none' when order_date < valid_from then 'before_history' else 'valid' end
        as match_type,
    valid_from, city, state_code, country, occupation
from current_sales s left join versions v on v.customer_key = s.customer_key
    and order_date >= covers_from and order_date < coalesce(valid_to, date 'infinity')
