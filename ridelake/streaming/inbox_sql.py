"""Reference SQL (DuckDB dialect) stating which deliveries the inbox stream loads."""

INBOX_STREAM_LOAD = """
with d as (
  select path, delivery_id, content_sha256,
    row_number() over (partition by path order by delivered_at, delivery_id) as rn,
    lag(content_sha256) over (partition by path order by delivered_at, delivery_id) as prev
  from file_deliveries
  where ends_with(path, '.xlsx') and not starts_with(regexp_extract(path, '[^/]*$'), '~$')
),
l as (
  select path, content_sha256 as loaded from load_ledger
  qualify row_number() over (partition by path order by loaded_at desc, content_sha256 desc) = 1
),
j as (select d.*, case when d.rn = 1 then l.loaded else d.prev end as last from d left join l using (path))
select delivery_id, path, content_sha256 from j where last is null or content_sha256 is distinct from last"""
