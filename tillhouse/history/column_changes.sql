-- Per tracked column, how it differs between versions that follow each other without a gap.
with cells as (
    select * from (select row({key}) as id, valid_from, valid_to, columns(lambda c: c in {tracked_names})::varchar
        from versions_{table})
    unpivot include nulls (value for column_name in ({tracked}))
),
differences as (
    select n.column_name, o.value as was, n.value as became,
        count(*) over (partition by n.id, n.valid_from) as together
    from cells o join cells n on n.id = o.id and n.column_name = o.column_name and n.valid_from = o.valid_to
    where o.value is distinct from n.value
)
select '{table}' as table_name, column_name, count(*) as changes, count(*) filter (together = 1) as sole_changes,
    count(*) filter (was is null) as filled, count(*) filter (became is null) as cleared,
    count(*) filter (lower(trim(was, ' ')) = lower(trim(became, ' '))) as cosmetic
from differences group by column_name
