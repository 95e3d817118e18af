with calendar as (select calendar_date, bool_or(working_day = 1) as is_working from "current_date" group by all)
select order_key, store_key, (delivery_date - order_date)::int as calendar_days,
    (count(*) filter (is_working))::int as working_days, (calendar_days - count(calendar_date))::int as unknown_days
from current_orders left join calendar on calendar_date > order_date and calendar_date <= delivery_date
where delivery_date >= order_date group by order_key, store_key, calendar_days
