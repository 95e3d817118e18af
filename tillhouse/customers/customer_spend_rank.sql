select customer_key, sum(net_price * quantity) as total_spend,
    rank() over (order by total_spend desc nulls last) as spend_rank,
    percent_rank() over (order by total_spend desc nulls last) as spend_percentile
from current_sales group by customer_key
