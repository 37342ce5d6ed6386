"""Reference SQL (DuckDB dialect) stating what the inbox jobs return."""

WORKBOOK_INGEST_PENDING = """
with latest as (
  select path, delivery_id, content_sha256 from file_deliveries
  where ends_with(path, '.xlsx') and not starts_with(regexp_extract(path, '[^/]*$'), '~$')
  qualify row_number() over (partition by path order by delivered_at desc, delivery_id desc) = 1
),
loads as (
  select path, content_sha256 as loaded from load_ledger
  qualify row_number() over (partition by path order by loaded_at desc, content_sha256 desc) = 1
)
select l.path, l.delivery_id, l.content_sha256 from latest l left join loads d using (path)
where d.loaded is null or l.content_sha256 is distinct from d.loaded"""

INBOX_IGNORED_FILES = r"""
select delivery_id, path, reason from (
  select delivery_id, path,
    case when starts_with(regexp_extract(path, '[^/]*$'), '~$') then 'lock_file'
      when not ends_with(path, '.xlsx') then 'not_workbook'
      when starts_with(path, 'inbox/connector/')
        and not regexp_matches(regexp_extract(path, '[^/]*$'), '^HC([0-9]+) [0-9]{1,2}\.[0-9]{4}\.xlsx$')
        then 'name_form' end as reason
  from file_deliveries
) x where reason is not null"""
