select n.valid_from as move_date, o.country as from_country, o.state_code as from_state,
    n.country as to_country, n.state_code as to_state, count(*) as customer_count
from versions_customer o join versions_customer n on n.customer_key = o.customer_key and n.valid_from = o.valid_to
where o.country is distinct from n.country or o.state_code is distinct from n.state_code
group by all
