"""Reference SQL (DuckDB dialect) stating what the connector jobs return."""

from __future__ import annotations

_BASE = "regexp_extract(path, '[^/]*$')"
_NAME = r"'^HC([0-9]+) [0-9]{1,2}\.[0-9]{4}\.xlsx$'"


def _date_of(t: str) -> str:
    return (
        "coalesce("
        f"case when regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"then cast(try_strptime({t}, '%Y-%m-%d') as date) end, "
        f"case when regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
        f"then cast(try_strptime({t}, '%Y-%m-%d %H:%M:%S') as date) end, "
        f"case when regexp_full_match({t}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
        f"then cast(try_strptime({t}, '%m/%d/%Y') as date) end, "
        f"case when regexp_full_match({t}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{2}}') "
        f"then cast(try_strptime('20' || split_part({t}, '/', 3) || '-' || split_part({t}, '/', 1) || '-' "
        f"|| split_part({t}, '/', 2), '%Y-%m-%d') as date) end, "
        f"case when regexp_full_match({t}, '[A-Za-z]+ [0-9]{{1,2}}, [0-9]{{4}}') "
        f"then cast(try_strptime({t}, '%B %d, %Y') as date) end)"
    )


_BLANK = "(dcell is null or (dcell.text is null and dcell.number is null and dcell.ts is null))"

_ROWS = f"""
files as (
  select path, delivery_id, cast(regexp_extract({_BASE}, {_NAME}, 1) as integer) as route_id
  from file_deliveries where regexp_matches({_BASE}, {_NAME})
  qualify row_number() over (partition by path order by delivered_at desc, delivery_id desc) = 1
),
rws as (
  select f.path, f.route_id, r.delivery_id, r.sheet_idx, r.sheet_name, r.row_idx, r.cells
  from sheet_rows r join files f using (delivery_id)
),
hdr as (
  select delivery_id, sheet_idx,
    list_position(list_transform(cells, lambda c: c.text), 'Date') as dpos,
    list_position(list_transform(cells, lambda c: c.text), 'Boardings') as bpos
  from rws where row_idx = 0
),
bound as (
  select r.path, r.route_id, r.delivery_id, r.sheet_idx, r.sheet_name, r.row_idx,
    r.cells[h.dpos] as dcell,
    case when h.bpos > 0 then r.cells[h.bpos] end as bcell
  from rws r join hdr h using (delivery_id, sheet_idx)
  where h.dpos > 0 and r.row_idx > 0
),
cut as (
  select delivery_id, sheet_idx, min(row_idx) filter (where {_BLANK}) as cut_row_idx
  from bound group by all
),
kept as (
  select b.*, coalesce(cast(dcell.ts as date), {_date_of("trim(dcell.text)")}) as date,
    coalesce(
      case when bcell.number is not null and not isnan(bcell.number)
        then try_cast(trunc(bcell.number) as integer) end,
      case when regexp_full_match(trim(bcell.text), '[+-]?[0-9]+') then try_cast(trim(bcell.text) as integer) end,
      0) as cnt
  from bound b join cut c using (delivery_id, sheet_idx)
  where c.cut_row_idx is null or b.row_idx < c.cut_row_idx
),
totals as (
  select path, route_id, date, cast(sum(cnt) as integer) as riders, count(*) as counted_rows
  from kept where date is not null group by all
)
"""

CONNECTOR_DAILY_TOTALS_PER_FILE = f"with {_ROWS} select * from totals"

CONNECTOR_RIDERSHIP_LOAD = f"with {_ROWS} select route_id, date, arg_min(riders, path) as riders from totals group by all"

CONNECTOR_FILE_WINNERS = f"""with {_ROWS}
select route_id, date, count(*) as files, min(path) as winner_path, arg_min(riders, path) as winner_riders,
  cast(sum(riders) - arg_min(riders, path) as bigint) as other_riders
from totals group by all having count(*) >= 2"""

CONNECTOR_UNPARSED_ROWS = f"""with {_ROWS}
select path, sheet_idx, row_idx, dcell.text as date_text from kept
where date is null and not {_BLANK}"""

CONNECTOR_SHEET_CUTOFFS = f"""with {_ROWS}
select b.path, b.sheet_idx, b.sheet_name, c.cut_row_idx, count(*) filter (where b.row_idx >= c.cut_row_idx)
  as rows_ignored
from bound b join cut c using (delivery_id, sheet_idx) where c.cut_row_idx is not null group by all"""

CONNECTOR_FILE_DISCOVERY = f"""
select path,
  case when regexp_matches({_BASE}, {_NAME}) then cast(regexp_extract({_BASE}, {_NAME}, 1) as integer) end
    as route_id,
  arg_max(delivery_id, (delivered_at, delivery_id)) as latest_delivery_id,
  count(*) as deliveries
from file_deliveries where starts_with(path, 'inbox/connector/') group by path"""

CONNECTOR_ROUTE_MONTH_COVERAGE = f"""with {_ROWS},
load as (select route_id, date, arg_min(riders, path) as riders from totals group by all)
select route_id, cast(date_trunc('month', date) as date) as month, count(*) as days_with_riders,
  cast(day(last_day(date)) as integer) as days_in_month,
  cast(day(last_day(date)) - count(*) as bigint) as missing_days,
  cast(sum(riders) as bigint) as riders
from load group by route_id, cast(date_trunc('month', date) as date), day(last_day(date))"""
