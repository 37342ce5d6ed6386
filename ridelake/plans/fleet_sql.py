"""Reference SQL (DuckDB dialect) stating what the fleet reports return."""

MONTHLY_SERVICE_REPORT = """
with e as (select cast(datetime as date) as day, upper(trim(route)) as route, coalesce(boardings, 0) as n from stored_boardings),
r as (select cast(starttime as date) as day, upper(trim(route)) as route, busid, starttime as s, endtime as t from stored_runtimes),
both_days as (select distinct day from e where day in (select day from r)),
days as (select date_trunc('month', day) as month, count(*) as days from both_days group by 1),
u as (select distinct date_trunc('month', day) as month, route, busid, s, t from r where day in (from both_days) and t > s),
-- A bus is out in the pieces between neighbouring run starts and ends that one of its runs covers.
cuts as (select month, route, busid, s as tick from u union select month, route, busid, t from u),
pieces as (select month, route, busid, tick, lead(tick) over (partition by month, route, busid order by tick) as upto from cuts),
held as (select * from pieces p where exists (
  from u where u.month = p.month and u.route is not distinct from p.route and u.busid is not distinct from p.busid and u.s <= p.tick and u.t >= p.upto)),
hours as (select month, route, sum(date_diff('second', tick, upto)) / 3600.0 as h from held group by all),
peaks as (select month, route, max(n) as peak from (
  select a.month, a.route, a.s, count(distinct b.busid) as n from u a join u b
    on a.month = b.month and a.route is not distinct from b.route and b.s <= a.s and b.t > a.s group by all) group by all),
keys as (
  select date_trunc('month', day) as month, route from e where day in (from both_days)
  union select date_trunc('month', day), route from r where day in (from both_days))
select cast(k.month as date) as month, k.route, d.days, cast(b.boardings as bigint) as boardings, coalesce(h.h, 0)::double as vehicle_hours,
  b.boardings / nullif(h.h, 0)::double as boardings_per_hour, coalesce(p.peak, 0) as peak_buses, x.unusable as unusable_runs
from keys k join days d using (month)
left join hours h on h.month = k.month and h.route is not distinct from k.route
left join peaks p on p.month = k.month and p.route is not distinct from k.route,
lateral (select coalesce(sum(n), 0) as boardings from e where day in (from both_days) and date_trunc('month', day) = k.month and route is not distinct from k.route) b,
lateral (select count(*) filter (where not coalesce(t > s, false)) as unusable from r where day in (from both_days) and date_trunc('month', day) = k.month and route is not distinct from k.route) x"""

PASSENGER_COUNTER_OUTAGES = """
with e as (select vehicle, cast(datetime as date) as day, boardings > 0 or alightings > 0 as heard from stored_boardings),
d as (
  select vehicle, day, coalesce(bool_or(heard), false) as counted from (
    from e union all select busid, cast(starttime as date), false from stored_runtimes
    union all select vehicle, date, false from stored_arrivals where actual_arrival_time is not null)
  where vehicle is not null and day in (select day from e) group by all),
s as (select vehicle, day, (select max(day) from d c where c.vehicle = d.vehicle and c.counted and c.day < d.day) as before from d where not counted)
select vehicle, min(day) as first_day, max(day) as last_day, count(*) as silent_days,
  (select min(day) from d c where c.vehicle = s.vehicle and c.counted and c.day > min(s.day)) as recovered_on
from s group by vehicle, before"""

_CLOCK = "case when regexp_full_match({0}, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') then date_diff('second', time '00:00:00', cast({0} as time)) end"

SEGMENT_RUNNING_TIMES = f"""
with v as (
  select date, upper(trim(route)) as route, coalesce(route, '') as sent, block_id, stop,
    {_CLOCK.format("scheduled_arrival_time")} as due, {_CLOCK.format("actual_arrival_time")} as came
  from stored_arrivals),
o as (select *, came + case when due - came > 43200 then 86400 when came - due > 43200 then -86400 else 0 end as tick from v where due is not null
  qualify row_number() over (partition by date, route, block_id, due order by sent) = 1),
n as (select *, lead(stop) over w as to_stop, lead(due) over w as next_due, lead(tick) over w as next_at from o
  window w as (partition by date, route, block_id order by due)),
g as (select route, stop as from_stop, to_stop, cast(due // 3600 as int) as hour, next_due - due as planned,
    case when next_at > tick then next_at - tick end as took
  from n where stop is not null and to_stop is not null)
select route, from_stop, to_stop, hour, count(*) as segments, count(took) as timed,
  list_sort(list(planned))[(count(*) + 1) // 2] as scheduled_median,
  list_sort(list(took) filter (where took is not null))[(count(took) + 1) // 2] as actual_median,
  list_sort(list(took) filter (where took is not null))[(count(took) * 9 + 9) // 10] as actual_p90
from g group by all"""

STOP_POSITION_REPAIR = """
with e as (select *, latitude is null or longitude is null or (latitude = 0 and longitude = 0) as lost from stored_boardings),
u as (select stop, list_sort(list(latitude))[(count(*) + 1) // 2] as lat, list_sort(list(longitude))[(count(*) + 1) // 2] as lon
  from e where not lost group by stop)
select e.vehicle, e.route, e.stop, case when lost and lat is not null then lat else latitude end as latitude,
  case when lost and lat is not null then lon else longitude end as longitude, datetime, boardings, alightings
from e left join u using (stop)"""
