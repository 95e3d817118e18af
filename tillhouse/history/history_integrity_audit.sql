select * from version_totals_customer
union all select * from version_totals_orders
union all select * from version_totals_order_rows
union all select * from version_totals_sales
