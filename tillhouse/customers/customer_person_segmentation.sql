with accounts as (
    select cluster_key, sum(net_price * quantity) as spend,
        percent_rank() over (order by spend desc nulls last) <= 0.10 as is_top
    from current_sales join customer_identity_clusters using (customer_key) group by customer_key, cluster_key
),
people as (
    select cluster_key as person_key, count(*) as buying_accounts, sum(spend) as total_spend,
        percent_rank() over (order by total_spend desc nulls last) <= 0.10 as is_top_person,
        bool_or(is_top) as has_top_account
    from accounts group by cluster_key
)
select person_key, buying_accounts, total_spend, if(is_top_person, 'Top 10%', 'Standard') as customer_segment,
    is_top_person and not has_top_account as is_promoted
from people
