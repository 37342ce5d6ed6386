"""Reference SQL (DuckDB dialect) stating what the ridership reports return."""

from ridelake.plans.connector_sql import CONNECTOR_RIDERSHIP_LOAD

MONTHLY_RIDERSHIP_ESTIMATE = f"""
with daily as (
  select 'connector' as service, cast(route_id as varchar) as route, date, riders from ({CONNECTOR_RIDERSHIP_LOAD})
  union all
  select 'circulator', upper(trim(route)), cast(datetime as date), sum(coalesce(boardings, 0)) from stored_boardings group by all),
k as (select *, date_trunc('month', date) as month, greatest(isodow(date), 5) as kind from daily),
g as (select service, route, month, count(*) as n, sum(riders) as total, avg(riders) as mean from k group by all),
days as (select g.*, cast(unnest(generate_series(g.month, last_day(g.month), interval 1 day)) as date) as day from g),
e as (
  select days.*, coalesce(k.riders, (
    select avg(o.riders) from k o where o.service = days.service and o.route is not distinct from days.route
      and o.month = days.month and o.kind = greatest(isodow(days.day), 5)), mean) as riders
  from days left join k on k.service = days.service and k.route is not distinct from days.route and k.date = days.day)
select service, route, cast(month as date) as month, n as counted_days, cast(total as bigint) as counted_riders, sum(riders)::double as estimated_riders
from e group by all"""
