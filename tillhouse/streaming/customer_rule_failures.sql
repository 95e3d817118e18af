-- The failures of the customer rules in each whole load.
select load_date, count(*) as checked_rows, count(*) filter (customer_key is null) as null_keys,
    count(distinct customer_key) filter (holders > 1) as repeated_keys,
    count(distinct gender) filter (gender not in ('male', 'female')) as bad_genders,
    count(*) filter (gender not in ('male', 'female')) as bad_gender_rows,
    null_keys + repeated_keys + bad_genders = 0 as passed
from (select *, count(*) over (partition by load_date, customer_key) as holders from raw_customer)
group by load_date
