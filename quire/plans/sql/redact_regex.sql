-- Marks of the invoice-number pattern INV- and six digits on every page of text and Markdown files:
-- half-open code-point offsets of each leftmost, non-overlapping match.
with pages as (
    select file_id, page_index, text
    from (/*include paginate_text*/) as p
),
pieces as (
    select
        file_id,
        page_index,
        regexp_extract_all(text, 'INV-[0-9]{6}') as matches,
        unnest(string_split_regex(text, 'INV-[0-9]{6}')) as piece,
        generate_subscripts(string_split_regex(text, 'INV-[0-9]{6}'), 1) as k
    from pages
),
walked as (
    select
        file_id,
        page_index,
        k,
        matches[k] as hit,
        sum(length(piece) + coalesce(length(matches[k]), 0)) over (
            partition by file_id, page_index order by k rows between unbounded preceding and current row
        ) as finish
    from pieces
)
select file_id, page_index, cast(finish - length(hit) as integer) as start, cast(finish as integer) as "end"
from walked
where hit is not null
