"""Reference SQL (DuckDB dialect) stating what the roster jobs return."""

from __future__ import annotations

_DATED = r"'^([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{2}|[0-9]{4})$'"
_BLOCK = r"'^([POBG])\w* ?([0-9])'"
_VEHICLE = r"'CC[0-9]{4}\(([0-9]{2})\)'"


def _sheet_date(name: str) -> str:
    t = f"trim({name})"
    y = f"regexp_extract({t}, {_DATED}, 3)"
    year = f"(case when length({y}) = 2 then '20' || {y} else {y} end)"
    return (
        f"case when regexp_matches({t}, {_DATED}) then cast(try_strptime({year} || '-' || "
        f"lpad(regexp_extract({t}, {_DATED}, 1), 2, '0') || '-' || lpad(regexp_extract({t}, {_DATED}, 2), 2, '0'), "
        "'%Y-%m-%d') as date) end"
    )


_ROSTER = f"""
files as (
  select path, delivery_id from file_deliveries
  where starts_with(path, 'inbox/roster/') and ends_with(path, '.xlsx')
  qualify row_number() over (partition by path order by delivered_at desc, delivery_id desc) = 1
),
rws as (
  select f.path, r.sheet_idx, r.sheet_name, r.row_idx, r.cells, {_sheet_date("r.sheet_name")} as sheet_date
  from sheet_rows r join files f using (delivery_id)
),
raw as (
  select path, sheet_idx, row_idx, sheet_date, cells[1].text as bus, cells[2].text as blk, cells[3].text as op
  from rws where sheet_date is not null and row_idx > 0
),
parsed as (
  select path, sheet_idx, row_idx,
    'CC' || regexp_extract(bus, '[0-9]{{3,4}}') as Bus,
    'Bus ' || nullif(regexp_extract(upper(bus), {_VEHICLE}, 1), '') as Vehicle,
    nullif(regexp_extract(upper(blk), 'ORANGE|PURPLE|BANNER|GREEN'), '') as Route,
    case when regexp_matches(upper(blk), {_BLOCK})
      then regexp_extract(upper(blk), {_BLOCK}, 1) || regexp_extract(upper(blk), {_BLOCK}, 2) end as Block,
    op as Operator, sheet_date as Date,
    case when contains(blk, 'PM') then 'PM' else 'AM' end as Time_of_day
  from raw where regexp_matches(bus, '[0-9]{{3}}') and length(op) > 0
),
checked as (
  select *, case when Block is null then 'null_key'
    when length(Bus) > 10 or length(Vehicle) > 10 or length(Route) > 15 or length(Block) > 15
      or length(Operator) > 50 then 'too_long' end as reason
  from parsed
),
valid as (select * from checked where reason is null)
"""

ROSTER_FIELD_PARSE = f"with {_ROSTER} select * from parsed"

ROSTER_REJECTS = f"with {_ROSTER} select path, sheet_idx, row_idx, reason from checked where reason is not null"

ROSTER_SHEET_SELECTION = f"""with {_ROSTER}
select path, sheet_idx, sheet_name, {_sheet_date("sheet_name")} as sheet_date, count(*) as rows
from rws group by all"""

ROSTER_APPEND_CONFLICTS = f"""with {_ROSTER},
batch as (select Bus, Block, Operator, Date, Time_of_day, count(*) as batch_rows from valid group by all)
select b.*, exists (select 1 from stored_operators s where s.Bus = b.Bus and s.Block = b.Block
  and s.Operator = b.Operator and s.Date = b.Date and s.Time_of_day = b.Time_of_day) as in_store
from batch b
where b.batch_rows >= 2 or exists (select 1 from stored_operators s where s.Bus = b.Bus and s.Block = b.Block
  and s.Operator = b.Operator and s.Date = b.Date and s.Time_of_day = b.Time_of_day)"""

OPERATOR_ROSTER_LOAD = f"""with {_ROSTER}
select Bus, Vehicle, Route, Block, Operator, Date, Time_of_day from valid v
where not exists (select 1 from stored_operators s where s.Bus = v.Bus and s.Block = v.Block
  and s.Operator = v.Operator and s.Date = v.Date and s.Time_of_day = v.Time_of_day)
qualify row_number() over (partition by Bus, Block, Operator, Date, Time_of_day
  order by path, sheet_idx, row_idx) = 1"""
