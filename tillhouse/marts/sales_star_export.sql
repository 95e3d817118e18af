select order_key, line_number, order_date, date_trunc('month', order_date)::date as order_month, working_day,
    product_name, brand, category_name, country_name as store_country, gender, country as customer_country,
    currency_code, quantity, (net_price * quantity)::decimal(38, 4) as revenue,
    ((net_price - unit_cost) * quantity)::decimal(38, 4) as margin
from current_sales
left join current_product using (product_key)
left join current_store using (store_key)
left join current_customer using (customer_key)
left join (select distinct on (calendar_date) * from "current_date" order by date_key) on order_date = calendar_date
