-- Per load: identical rows once, without null or conflicting keys.
select * from (select distinct * from raw_{table} where {has_key})
qualify count(*) over (partition by load_date, {key}) = 1
