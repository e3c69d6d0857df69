-- Each request with the account's cumulative credits, ordered by time then request id.
with lines as (select distinct on (request_id) * from service_log)
select
    request_id,
    account_id,
    request_ts,
    credits,
    sum(credits) over (partition by account_id order by request_ts, request_id rows between unbounded preceding and current row) as used_to_date
from lines
