-- Files whose bytes equal another file's, pointing at the earliest upload (ties: smaller id).
with hashed as (
    select file_id, sha256(content) as sha256, uploaded_at
    from source_files
    where content is not null and octet_length(content) > 0
), groups as (
    select sha256, count(*) as copies, first(file_id order by uploaded_at, file_id) as original_id
    from hashed
    group by sha256
    having count(*) >= 2
)
select h.file_id, h.sha256, g.original_id, cast(g.copies as integer) as copies
from hashed h join groups g using (sha256)
