-- How the accepted keys of each load compare with those of the load before.
with now as (select load_date, row({key}) as id, row({tracked}) as state from accepted_{table}),
earlier as (select next_load as load_date, id, state from now join loads_{table} using (load_date)),
counts as (
    select load_date,
        count(*) filter (earlier.state is null) as inserted,
        count(*) filter (earlier.state <> now.state) as changed,
        count(*) filter (now.state is null) as deleted,
        count(now.state) as present
    from now full join earlier using (load_date, id) group by load_date
)
select table_name, load_date, coalesce(inserted, 0) as inserted_keys, coalesce(changed, 0) as changed_keys,
    coalesce(present - inserted - changed, 0) as unchanged_keys, coalesce(deleted, 0) as deleted_keys,
    (select count(*) from raw_{table} r anti join accepted_{table} using (load_date, {key})
        where r.load_date = l.load_date) as quarantined_rows,
    coalesce(present, 0) as open_versions,
    coalesce(sum(inserted + changed) over (order by load_date), 0)::bigint as total_versions
from loads_{table} l left join counts using (load_date)
