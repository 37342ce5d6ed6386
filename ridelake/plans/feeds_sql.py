"""Reference SQL (DuckDB dialect) stating what the feed jobs return.

Each constant is a plain query over views named after the landed and stored
tables.  Tests run it next to the Spark job and compare the rows.  The
fragments below spell out, per feed, the renames, null forms and checks the
jobs apply.
"""

from __future__ import annotations

QUARTER = ("2024-01-01", "2024-03-31")

_TIME = "'^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\\z'"

# Per feed: the conformed projection, the key, the reject reason, the day of a
# stored row and the partition day of a conformed row.
_FEEDS = {
    "arrivals": dict(
        feed="arrival_feed",
        stored="stored_arrivals",
        columns="date, route, stop, block_id, scheduled_arrival_time, actual_arrival_time, "
        "scheduled_departure_time, actual_departure_time, on_time_status, vehicle",
        project="date, route, stop, blockid as block_id, scheduledarrivaltime as scheduled_arrival_time, "
        "case when actualarrivaltime in ('NaT', '') then null else actualarrivaltime end as actual_arrival_time, "
        "scheduleddeparturetime as scheduled_departure_time, "
        "case when actualdeparturetime in ('NaT', '') then null else actualdeparturetime end as actual_departure_time, "
        "ontimestatus as on_time_status, "
        "case when vehicle = 'nan' then null else vehicle end as vehicle",
        keys=("date", "route", "block_id", "scheduled_arrival_time"),
        reason="case when date is null or route is null or block_id is null or scheduled_arrival_time is null "
        "then 'null_key' "
        f"when (scheduled_arrival_time is not null and not regexp_matches(scheduled_arrival_time, {_TIME})) "
        f"or (actual_arrival_time is not null and not regexp_matches(actual_arrival_time, {_TIME})) "
        f"or (scheduled_departure_time is not null and not regexp_matches(scheduled_departure_time, {_TIME})) "
        f"or (actual_departure_time is not null and not regexp_matches(actual_departure_time, {_TIME})) "
        "then 'bad_time' "
        "when length(route) > 50 or length(block_id) > 100 or length(on_time_status) > 10 "
        "or length(vehicle) > 20 then 'too_long' end",
        stored_day="date",
        row_day="date",
        feed_row_day="date",
    ),
    "boardings": dict(
        feed="boarding_feed",
        stored="stored_boardings",
        columns="vehicle, route, stop, latitude, longitude, datetime, boardings, alightings",
        project="vehicle, route, stop, latitude, longitude, datetime, entries as boardings, exits as alightings",
        keys=("vehicle", "route", "stop", "datetime"),
        reason="case when vehicle is null or route is null or stop is null or datetime is null then 'null_key' "
        "when length(vehicle) > 15 or length(route) > 20 or length(stop) > 70 then 'too_long' end",
        stored_day="cast(datetime as date)",
        row_day="cast(datetime as date)",
        feed_row_day="cast(datetime as date)",
    ),
    "runtimes": dict(
        feed="runtime_feed",
        stored="stored_runtimes",
        columns="busid, route, starttime, endtime",
        project="vehicle as busid, route, start_time as starttime, end_time as endtime",
        keys=("busid", "starttime"),
        reason="case when busid is null or starttime is null then 'null_key' "
        "when length(busid) > 10 then 'too_long' end",
        stored_day="cast(starttime as date)",
        row_day="cast(starttime as date)",
        feed_row_day="cast(start_time as date)",
    ),
}


def _spine(start: str, end: str) -> str:
    return (
        f"select cast(d as date) as day from generate_series(date '{start}', date '{end}', interval 1 day) t(d)"
    )


def _pending(f: dict, start: str, end: str, force: bool) -> str:
    if force:
        return _spine(start, end)
    return (
        f"select day from ({_spine(start, end)}) s where day not in "
        f"(select {f['stored_day']} from {f['stored']} where {f['stored_day']} is not null)"
    )


def _checked(f: dict, where: str) -> str:
    return (
        f"select *, {f['reason']} as reason from "
        f"(select request_date, load_seq, {f['project']} from {f['feed']} where {where}) o"
    )


def _chosen(f: dict, order: str = "request_date asc, load_seq desc") -> str:
    keys = ", ".join(f["keys"])
    return (
        f"select {f['columns']} from checked where reason is null "
        f"qualify row_number() over (partition by {keys} order by {order}) = 1"
    )


def _key_match(f: dict, a: str, b: str) -> str:
    return " and ".join(f"{a}.{k} = {b}.{k}" for k in f["keys"])


def _offered_where(f: dict, start: str, end: str, force: bool) -> str:
    return f"request_date in (select day from ({_pending(f, start, end, force)}) p)"


def pending_days_sql(feed: str) -> str:
    f = _FEEDS[feed]
    return (
        f"select day, cast(row_number() over (order by day desc) as integer) as rank "
        f"from ({_pending(f, *QUARTER, False)}) p"
    )


def backfill_sql(feed: str, start: str, end: str, force: bool) -> str:
    f = _FEEDS[feed]
    return (
        f"with checked as ({_checked(f, _offered_where(f, start, end, force))}), "
        f"chosen as ({_chosen(f)}) "
        f"select {f['columns']} from {f['stored']} s where not exists "
        f"(select 1 from chosen c where {_key_match(f, 'c', 's')}) "
        f"union all select {f['columns']} from chosen"
    )


def rejects_sql(feed: str) -> str:
    f = _FEEDS[feed]
    return (
        f"with checked as ({_checked(f, _offered_where(f, *QUARTER, False))}) "
        "select distinct request_date, load_seq, reason from checked where reason is not null"
    )


def touched_sql(feed: str) -> str:
    f = _FEEDS[feed]
    return (
        f"with checked as ({_checked(f, _offered_where(f, *QUARTER, False))}), "
        f"chosen as ({_chosen(f)}) "
        f"select {f['row_day']} as date, count(*) as chosen_rows, "
        f"count(*) filter (where not exists (select 1 from {f['stored']} s where {_key_match(f, 'c', 's')})) "
        "as new_rows from chosen c group by all"
    )


def rebuild_sql(feed: str) -> str:
    f = _FEEDS[feed]
    return f"with checked as ({_checked(f, 'true')}), chosen as ({_chosen(f)}) select * from chosen"


def staging_sql(feed: str) -> str:
    f = _FEEDS[feed]
    return (
        f"with checked as ({_checked(f, 'true')}) "
        f"select distinct request_date, load_seq, {f['columns']} from checked where reason is null"
    )


def stream_upsert_sql(feed: str) -> str:
    f = _FEEDS[feed]
    return (
        f"with checked as ({_checked(f, 'true')}), "
        f"chosen as ({_chosen(f, 'request_date desc, load_seq desc')}) "
        f"select {f['columns']} from {f['stored']} s where not exists "
        f"(select 1 from chosen c where {_key_match(f, 'c', 's')}) "
        f"union all select {f['columns']} from chosen"
    )


def _per_feed_union(build) -> str:
    return " union all ".join(f"select '{name}' as feed, * from ({build(f)}) x" for name, f in _FEEDS.items())


FEED_LATE_ROWS = (
    "select feed, request_date, row_day, count(*) as rows from ("
    + " union all ".join(
        f"select distinct '{name}' as feed, request_date, load_seq, {f['feed_row_day']} as row_day from {f['feed']}"
        for name, f in _FEEDS.items()
    )
    + ") x where row_day is not null and row_day <> request_date group by all"
)

RELANDED_EXTRACTS = (
    "select feed, request_date, max(n) as landings, count(*) as positions from ("
    + " union all ".join(
        f"select '{name}' as feed, request_date, load_seq, count(*) as n from {f['feed']} group by all"
        for name, f in _FEEDS.items()
    )
    + ") x group by all having max(n) > 1"
)

_NULL_FORM_COLUMNS = {
    "arrivals": [
        ("date", False),
        ("route", True),
        ("stop", True),
        ("blockid", True),
        ("scheduledarrivaltime", True),
        ("actualarrivaltime", True),
        ("scheduleddeparturetime", True),
        ("actualdeparturetime", True),
        ("vehicle", True),
        ("ontimestatus", True),
    ],
    "boardings": [
        ("vehicle", True),
        ("route", True),
        ("stop", True),
        ("latitude", False),
        ("longitude", False),
        ("datetime", False),
        ("entries", False),
        ("exits", False),
    ],
    "runtimes": [("route", True), ("vehicle", True), ("start_time", False), ("end_time", False)],
}

FEED_NULL_FORMS = " union all ".join(
    f"select '{name}' as feed, '{col}' as \"column\", "
    f"count(*) filter (where {col} is null) as nulls, "
    + (f"count(*) filter (where {col} in ('NaT', 'nan', '')) " if is_text else "cast(0 as bigint) ")
    + f"as text_nulls, count(*) as positions from (select distinct * from {_FEEDS[name]['feed']}) d"
    for name, cols in _NULL_FORM_COLUMNS.items()
    for col, is_text in cols
)

ARRIVAL_KEY_COLLISIONS = (
    f"with checked as ({_checked(_FEEDS['arrivals'], 'true')}) "
    "select date, route, block_id, scheduled_arrival_time, count(distinct coalesce(stop, chr(0) || 'null')) "
    "as stops, count(distinct (request_date, load_seq)) as rows from checked where reason is null "
    "group by all having count(distinct coalesce(stop, chr(0) || 'null')) >= 2"
)


def _backfill_all_part(name: str) -> str:
    f = _FEEDS[name]
    start, end = QUARTER
    return (
        f"select '{name}' as feed, s.day, "
        "case when p.day is null then 'already_loaded' when coalesce(c.offered, 0) > 0 then 'loaded' "
        "else 'no_extract' end as action, "
        "case when p.day is null then 0 else coalesce(c.offered, 0) end as offered_rows, "
        "case when p.day is null then 0 else coalesce(c.rejected, 0) end as rejected_rows "
        f"from ({_spine(start, end)}) s "
        f"left join ({_pending(f, start, end, False)}) p on p.day = s.day "
        f"left join (select request_date, count(distinct load_seq) as offered, "
        f"count(distinct case when reason is not null then load_seq end) as rejected "
        f"from ({_checked(f, 'true')}) k group by all) c on c.request_date = s.day"
    )


FEED_BACKFILL_ALL = " union all ".join(_backfill_all_part(n) for n in _FEEDS)

ARRIVAL_PENDING_DAYS = pending_days_sql("arrivals")
BOARDING_PENDING_DAYS = pending_days_sql("boardings")
RUNTIME_PENDING_DAYS = pending_days_sql("runtimes")

ARRIVAL_BACKFILL = backfill_sql("arrivals", *QUARTER, False)
ARRIVAL_BACKFILL_FORCED = backfill_sql("arrivals", *QUARTER, True)
ARRIVAL_RELOAD_DAY = backfill_sql("arrivals", "2024-03-05", "2024-03-05", True)
BOARDING_BACKFILL = backfill_sql("boardings", *QUARTER, False)
BOARDING_BACKFILL_FORCED = backfill_sql("boardings", *QUARTER, True)
RUNTIME_BACKFILL = backfill_sql("runtimes", *QUARTER, False)
RUNTIME_BACKFILL_FORCED = backfill_sql("runtimes", *QUARTER, True)

ARRIVAL_LOAD_REJECTS = rejects_sql("arrivals")
BOARDING_LOAD_REJECTS = rejects_sql("boardings")
RUNTIME_LOAD_REJECTS = rejects_sql("runtimes")

ARRIVAL_TOUCHED_PARTITIONS = touched_sql("arrivals")
BOARDING_TOUCHED_PARTITIONS = touched_sql("boardings")
RUNTIME_TOUCHED_PARTITIONS = touched_sql("runtimes")

ARRIVAL_HISTORY_REBUILD = rebuild_sql("arrivals")
BOARDING_HISTORY_REBUILD = rebuild_sql("boardings")
RUNTIME_HISTORY_REBUILD = rebuild_sql("runtimes")

ARRIVAL_EXTRACT_STAGING = staging_sql("arrivals")
BOARDING_EXTRACT_STAGING = staging_sql("boardings")
RUNTIME_EXTRACT_STAGING = staging_sql("runtimes")
