with placed as (
    select *, date_trunc('month', min(order_date) over (partition by customer_key))::date as cohort_month
    from current_orders where customer_key is not null and order_date is not null
),
sizes as (select cohort_month, count(distinct customer_key) as cohort_size from placed group by all)
select cohort_month, datediff('month', cohort_month, order_date)::int as months_since, cohort_size,
    count(distinct customer_key) as active_customers, count(*) as order_count,
    active_customers / cohort_size as retention
from placed join sizes using (cohort_month) group by cohort_month, months_since, cohort_size
