with usable as (
  select vec_id, list_transform(embedding, lambda x: floor(256 * x::double)) as vector
  from embeddings
  where embedding is not null and len(list_filter(embedding, lambda x: x is null or not isfinite(x))) = 0),
scored as (
  select query.vec_id as query_id, candidate.vec_id, list_dot_product(query.vector, candidate.vector)::bigint as score
  from usable as query, usable as candidate
  where query.vec_id % 50 = 0 and candidate.vec_id <> query.vec_id)
select query_id, (row_number() over (partition by query_id order by score desc, vec_id))::int as rank, vec_id, score
from scored qualify rank <= 5
