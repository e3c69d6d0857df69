-- Requests, successes, pages, time and credits per account and parse mode; resent lines once.
with lines as (select distinct on (request_id) * from service_log)
select
    account_id,
    mode,
    count(*) as requests,
    cast(sum(case when status = 200 then 1 else 0 end) as bigint) as ok,
    cast(sum(pages) as bigint) as pages,
    cast(sum(processing_ms) as bigint) as processing_ms,
    sum(credits) as credits,
    case when mode is null then null else coalesce(sum(
        case when status = 200 and endpoint = '/extraction/parse'
             then pages * (case mode when 'text' then 1.0 when 'structure' then 1.5 when 'understand' then 9.0 when 'agentic' then 18.0 end)
        end), 0) end as expected_credits,
    min(request_ts) as first_ts,
    max(request_ts) as last_ts
from lines
group by account_id, mode
