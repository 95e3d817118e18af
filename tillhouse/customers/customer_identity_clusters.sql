with recursive marks as (
    select * from (
        select customer_key, birthday, unnest(['name', 'address']) as kind,
            lower(trim(unnest([given_name, street_address]), ' ')) as one,
            lower(trim(unnest([surname, zip_code]), ' ')) as other
        from current_customer
    ) where one <> '' and other <> ''
),
links as (
    select a.customer_key as here, b.customer_key as there from marks a join marks b using (birthday, kind, one, other)
),
reached(customer_key, other) as (
    select customer_key, customer_key from current_customer
    union select customer_key, there from reached join links on here = other
)
select customer_key, min(other) as cluster_key, count(*) over (partition by min(other)) as cluster_size
from reached group by customer_key
