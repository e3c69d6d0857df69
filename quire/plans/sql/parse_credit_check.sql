-- Credits charged on successful parse replies against pages times the mode's published rate.
with replies as (
    select
        mode,
        cast(json_extract(body, '$.metrics.pagesProcessed') as integer) as pages,
        cast(json_extract(body, '$.usage.data_extraction_credits.cost') as double) as cost
    from parse_replies
    where http_status = 200 and json_valid(body)
), card as (
    select feature as mode, rate from credit_rates where feature_group = 'parse'
)
select
    r.mode,
    count(*) as replies,
    cast(sum(r.pages) as bigint) as pages,
    sum(r.cost) as charged,
    sum(r.pages * c.rate) as expected,
    cast(sum(case when abs(r.cost - r.pages * c.rate) > 1e-9 then 1 else 0 end) as bigint) as mismatches
from replies r left join card c using (mode)
group by r.mode
