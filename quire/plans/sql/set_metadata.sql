-- Title and author of each output document after its setMetadata actions in order.
with meta as (
    select out_doc_id, part_index, action_index,
           json_extract_string(action, '$.title') as title,
           json_extract_string(action, '$.author') as author
    from build_actions
    where action is not null and json_valid(action) and json_extract_string(action, '$.type') = 'setMetadata'
)
select
    out_doc_id,
    last(title order by part_index nulls last, action_index) filter (where title is not null) as title,
    last(author order by part_index nulls last, action_index) filter (where author is not null) as author
from meta
group by out_doc_id
