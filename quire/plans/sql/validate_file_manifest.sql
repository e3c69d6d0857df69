-- Audit of every uploaded file: location, bytes present, PDF magic, checksum, length, name.
select
    file_id,
    coalesce(regexp_matches(path, '^(?i)(https?|ftp)://[^/]+'), false) as is_remote,
    coalesce(content is not null and octet_length(content) > 0, false) as has_content,
    coalesce(starts_with(hex(content), '255044462D'), false) as is_pdf,
    case when declared_sha256 is null or content is null then null else lower(declared_sha256) = sha256(content) end as sha256_ok,
    case when declared_length is null or content is null then null else declared_length = octet_length(content) end as length_ok,
    coalesce(filename, case when regexp_extract(path, '[^/]*$') = '' then 'document' else regexp_extract(path, '[^/]*$') end) as name,
    coalesce(content is not null and octet_length(content) > 0, false)
        and coalesce(case when declared_sha256 is null or content is null then null else lower(declared_sha256) = sha256(content) end, true)
        and coalesce(case when declared_length is null or content is null then null else declared_length = octet_length(content) end, true) as valid
from source_files
