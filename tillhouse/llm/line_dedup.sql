with split as (select doc_id, string_split(coalesce(text, ''), chr(10)) as parts from documents),
lines as (select doc_id, unnest(parts) as line, generate_subscripts(parts, 1) as position from split),
keyed as (
  select *, translate(trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)),
    'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as line_key
  from lines),
judged as (select *, length(line_key) >= 10 and doc_id > min(doc_id) over (partition by line_key) as dropped from keyed)
select doc_id, count(*) as n_lines, count(*) filter (dropped) as n_dropped,
  sha256(coalesce(string_agg(line, chr(10) order by position) filter (not dropped), '')) as kept_sha256
from judged group by doc_id
