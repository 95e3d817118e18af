select * from column_changes_customer
union all select * from column_changes_orders
union all select * from column_changes_order_rows
union all select * from column_changes_sales
