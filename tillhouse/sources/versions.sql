-- A version is a run of consecutive loads in which a key has the same tracked values.
with runs as (
    select a.*, l.next_load,
        l.position - row_number() over (partition by {key}, {tracked} order by load_date) as run
    from accepted_{table} a
    join (select *, row_number() over (order by load_date) as position from loads_{table}) l using (load_date)
)
select * exclude (load_date, next_load, run), load_date as valid_from,
    first_value(next_load) over (partition by {key}, {tracked}, run order by load_date desc) as valid_to
from runs
qualify load_date = min(load_date) over (partition by {key}, {tracked}, run)
