"""Reference SQL (DuckDB dialect) stating what the monthly grid jobs return."""

from __future__ import annotations


def _blank(c: str) -> str:
    return f"({c} is null or ({c}.text is null and {c}.number is null and {c}.ts is null))"


def _label(c: str) -> str:
    return (
        f"case when {_blank(c)} then null else coalesce({c}.text, "
        f"case when {c}.number = floor({c}.number) then cast(cast({c}.number as bigint) as varchar) "
        f"else cast({c}.number as varchar) end, cast({c}.ts as varchar)) end"
    )


_GRID = f"""
files as (
  select path, delivery_id, content_sha256 from file_deliveries
  where starts_with(path, 'inbox/monthly/') and ends_with(path, '.xlsx')
  qualify row_number() over (partition by path order by delivered_at desc, delivery_id desc) = 1
),
ledger_latest as (
  select path, content_sha256 as loaded from load_ledger
  qualify row_number() over (partition by path order by loaded_at desc, content_sha256 desc) = 1
),
rws as (
  select f.path, r.delivery_id, r.sheet_idx, r.row_idx, r.cells
  from sheet_rows r join files f using (delivery_id)
  where not (starts_with(lower(r.sheet_name), 'summary') or starts_with(lower(r.sheet_name), 'sheet'))
),
trimmed as (
  select * from (
    select *, row_number() over (partition by delivery_id, sheet_idx order by row_idx desc) as rn_end from rws
  ) t where row_idx >= 7 and rn_end > 2
),
hdr as (
  select delivery_id, sheet_idx, arg_min(cells, row_idx) as header, min(row_idx) as hidx from trimmed group by all
),
body as (select t.* from trimmed t join hdr h using (delivery_id, sheet_idx) where t.row_idx > h.hidx),
poss as (
  select path, delivery_id, sheet_idx, pos, count(*) as body_cells from (
    select path, delivery_id, sheet_idx, row_idx, cells, unnest(range(len(cells))) as pos from body
  ) x where not {_blank("cells[pos + 1]")} group by all
),
kp as (
  select delivery_id, sheet_idx, pos, row_number() over (partition by delivery_id, sheet_idx order by pos) as ord
  from poss where body_cells >= 4
),
hasdate as (
  select kp.delivery_id, kp.sheet_idx, bool_or(kp.ord >= 3 and h.header[kp.pos + 1].ts is not null) as has_date
  from kp join hdr h using (delivery_id, sheet_idx) group by all
),
sheetstat as (
  select s.delivery_id, s.sheet_idx, coalesce(hd.has_date, false) as has_date
  from (select distinct delivery_id, sheet_idx from rws) s left join hasdate hd using (delivery_id, sheet_idx)
),
status as (
  select f.path, f.delivery_id,
    case when f.content_sha256 = l.loaded then 'unchanged'
      when exists (select 1 from sheetstat ss where ss.delivery_id = f.delivery_id and not ss.has_date)
        then 'no_date_header'
      else 'loaded' end as status
  from files f left join ledger_latest l using (path)
),
lab as (
  select delivery_id, sheet_idx, max(pos) filter (where ord = 1) as rp, max(pos) filter (where ord = 2) as bp
  from kp group by all
),
labelled as (
  select b.path, b.delivery_id, b.sheet_idx, b.row_idx, b.cells,
    {_label("b.cells[lab.rp + 1]")} as r0, {_label("b.cells[lab.bp + 1]")} as b0
  from body b join lab using (delivery_id, sheet_idx)
),
filled as (
  select *,
    last_value(r0 ignore nulls) over (partition by delivery_id, sheet_idx order by row_idx
      rows between unbounded preceding and current row) as Route,
    last_value(b0 ignore nulls) over (partition by delivery_id, sheet_idx order by row_idx
      rows between unbounded preceding and current row) as Block
  from labelled
),
krows as (
  select f.* from filled f join status s using (delivery_id)
  where s.status = 'loaded' and f.Block is not null and f.Block <> 'Total'
),
dates as (
  select kp.delivery_id, kp.sheet_idx, kp.pos, cast(h.header[kp.pos + 1].ts as date) as day
  from kp join hdr h using (delivery_id, sheet_idx)
  where kp.ord >= 3 and h.header[kp.pos + 1].ts is not null
),
picked as (
  select k.path, k.sheet_idx, k.row_idx, d.pos as position, d.day as RidershipDate, k.Route, k.Block,
    k.cells[d.pos + 1] as c
  from krows k join dates d using (delivery_id, sheet_idx)
),
cells as (
  select path, sheet_idx, row_idx, cast(position as integer) as position, RidershipDate, Route, Block,
    try_cast(regexp_replace(Block, '[^0-9]', '', 'g') as integer) as BlockID,
    coalesce(
      case when c.number is not null and not isnan(c.number) then try_cast(trunc(c.number) as integer) end,
      case when regexp_full_match(c.text, '[0-9]+') then try_cast(c.text as integer) end) as Riders
  from picked
  where (c.number is not null and not isnan(c.number)) or coalesce(regexp_full_match(c.text, '[0-9]+'), false)
),
valid as (select * from cells where BlockID is not null and Route is not null and length(Route) <= 10)
"""

MONTHLY_BLOCK_RIDERSHIP_LOAD = f"""with {_GRID}
select RidershipDate, Route, BlockID, Riders from valid
qualify row_number() over (partition by RidershipDate, Route, BlockID
  order by path desc, sheet_idx desc, row_idx desc, position desc) = 1"""

MONTHLY_GRID_FILE_STATUS = f"with {_GRID} select path, delivery_id, status from status"

GRID_RIDERSHIP_CELLS = f"""with {_GRID}
select path, sheet_idx, row_idx, position, RidershipDate, Route, BlockID, Riders from valid"""

GRID_DROPPED_COLUMNS = f"""with {_GRID}
select p.path, p.sheet_idx, cast(p.pos as integer) as position, p.body_cells,
  cast(h.header[p.pos + 1].ts as date) as header_date
from poss p left join hdr h using (delivery_id, sheet_idx) where p.body_cells < 4"""

GRID_FILLED_LABELS = f"""with {_GRID}
select path, sheet_idx, row_idx, Route, Block, b0 is null as block_filled, r0 is null as route_filled
from krows where r0 is null or b0 is null"""

GRID_BLOCK_LABEL_COLLISIONS = f"""with {_GRID}
select path, Route, BlockID, list_sort(list(distinct Block)) as labels, count(*) as cells
from valid group by all having count(distinct Block) >= 2"""
