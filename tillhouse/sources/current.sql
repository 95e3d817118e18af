-- The accepted rows of the latest load.
select * exclude (load_date) from accepted_{table}
where load_date = (select max(load_date) from raw_{table})
