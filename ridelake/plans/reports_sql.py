"""Reference SQL (DuckDB dialect) stating what the service reports return."""

ARRIVAL_ON_TIME_SHARE = """
select upper(trim(route)) as route, date, count(*) as arrivals,
  count(*) filter (where lower(trim(on_time_status)) = 'on time') as on_time,
  count(*) filter (where lower(trim(on_time_status)) = 'early') as early,
  count(*) filter (where lower(trim(on_time_status)) = 'late') as late,
  count(*) filter (where lower(trim(on_time_status)) = 'missed') as missed,
  case when count(*) filter (where lower(trim(on_time_status)) in ('on time', 'early', 'late')) > 0
    then (count(*) filter (where lower(trim(on_time_status)) = 'on time'))::double
      / count(*) filter (where lower(trim(on_time_status)) in ('on time', 'early', 'late')) end as on_time_share
from stored_arrivals group by all"""

BOARDING_STOP_DAILY_ACTIVITY = """
select stop, cast(datetime as date) as day, count(*) as events,
  cast(coalesce(sum(boardings), 0) as bigint) as boardings,
  cast(coalesce(sum(alightings), 0) as bigint) as alightings
from stored_boardings group by all"""

RUNTIME_BUS_DAILY_HOURS = """
select busid, cast(starttime as date) as day, count(*) as runs,
  count(*) filter (where endtime is not null and endtime >= starttime) as timed_runs,
  coalesce(sum(date_diff('second', starttime, endtime)) filter (where endtime is not null and endtime >= starttime), 0)
    / 3600.0 as hours
from stored_runtimes group by all"""
