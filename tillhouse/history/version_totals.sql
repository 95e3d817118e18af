-- The totals of a sound history.
with per_key as (
    select count(*) as versions, count(*) filter (valid_to is null) as still_open,
        count(*) filter (gap > 0) as gaps, sum(gap) as gap_days
    from (select *, valid_from - lag(valid_to) over (partition by {key} order by valid_from) as gap
        from versions_{table})
    group by {key}
)
select '{table}' as table_name, count(*) as key_count, coalesce(sum(versions), 0)::bigint as total_versions,
    coalesce(sum(still_open), 0)::bigint as open_versions, count(*) filter (still_open = 0) as deleted_keys,
    coalesce(sum(gaps), 0)::bigint as gap_count, coalesce(sum(gap_days), 0)::bigint as gap_days,
    coalesce(max(versions), 0) as max_versions, 0::bigint as broken_versions
from per_key
