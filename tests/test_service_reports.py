"""Worked cases of the service, feed history and grid reports; expected values are written out by hand."""

import datetime as dt

from ridelake.plans import feed_history, grid_totals, service
from ridelake.tables import ARRIVALS, BOARDINGS, OPERATORS, RUNTIMES

D, T = dt.date(2024, 3, 1), dt.datetime


def _visit(due, came, status="On Time", vehicle="CC1", stop="A"):
    return (D, " orange", stop, "O_1", due, came, None, None, status, vehicle)


def test_waits_follow_squared_gaps(spark):
    rows = [_visit("23:00:00", "23:10:00"), _visit("23:30:00", "23:40:00"), _visit("23:50:00", "00:10:00"), _visit("23:55:00", "NaT")]
    (row,) = service.waiting_times(spark.createDataFrame(rows, ARRIVALS.schema)).collect()
    assert (row.route, row.visits, row.arrived) == ("ORANGE", 4, 3)
    assert row.actual_wait == 900
    assert abs(row.scheduled_wait - (1800**2 + 1200**2 + 300**2) / 2 / 3300) < 1e-9


def test_shared_visits_count_apart(spark):
    roster = [("CC1", "V", "Orange", "B1", "Ann", D, "AM"), ("CC1", "V", "Orange", "B2", "Ann", D, "AM"), ("CC1", "V", "Orange", "B1", "Bo", D, "PM"), ("CC1", "V", "Orange", "B1", "Ann", D, "PM")]
    visits = [_visit("08:00:00", "08:01:00", " on time "), _visit("09:00:00", None), _visit("10:00:00", "10:09:00", "Late"), _visit("13:00:00", "13:00:00"), _visit("13:00:00", "13:00:00", vehicle="CC2")]
    found = service.operator_punctuality(spark.createDataFrame(roster, OPERATORS.schema), spark.createDataFrame(visits, ARRIVALS.schema))
    assert {tuple(r) for r in found.collect()} == {("Ann", 3, 2, 1, 0.5, 1), ("Bo", 0, 0, 0, None, 1)}


def test_events_go_to_the_latest_lasting_run(spark):
    runs = [("CC1", "Orange", T(2024, 3, 1, 8), T(2024, 3, 1, 9)), ("CC1", "Green", T(2024, 3, 1, 12), None), ("CC2", "Green", T(2024, 3, 1, 8), T(2024, 3, 1, 7))]
    event = lambda hour, minute, on, off, day=1: ("CC1", "Orange", "A", None, None, T(2024, 3, day, hour, minute), on, off)
    events = [event(8, 0, 5, 0), event(8, 30, 3, 2), event(8, 30, 1, None), event(9, 30, 50, 0), event(23, 0, 1, 4), event(0, 5, 9, 0, day=2)]
    found = service.passenger_loads(spark.createDataFrame(runs, RUNTIMES.schema), spark.createDataFrame(events, BOARDINGS.schema))
    assert {(r.busid, r.route, r.stop_events, r.boardings, r.alightings, r.peak_load) for r in found.collect()} == {
        ("CC1", "Orange", 3, 9, 2, 7), ("CC1", "Green", 1, 1, 4, 0), ("CC2", "Green", 0, 0, 0, 0)
    }


def test_a_run_goes_on_in_the_next_month(spark):
    runs = [("CC1", "Orange", T(2024, 1, 31, 23), T(2024, 2, 1, 1)), ("CC1", "Green", T(2024, 4, 30, 22), None), ("CC2", "Green", T(2024, 1, 31, 23), T(2024, 3, 1, 9))]
    event = lambda bus, at, on, off: (bus, "Orange", "A", None, None, at, on, off)
    events = [
        event("CC1", T(2024, 1, 31, 23, 30), 4, 0), event("CC1", T(2024, 2, 1, 0, 30), 2, 1), event("CC1", T(2024, 2, 1, 1, 30), 9, 0),
        event("CC1", T(2024, 5, 1, 0, 10), 9, 0), event("CC2", T(2024, 3, 1, 8), 6, 0),
    ]
    found = service.passenger_loads(spark.createDataFrame(runs, RUNTIMES.schema), spark.createDataFrame(events, BOARDINGS.schema))
    assert {(r.busid, r.route, r.stop_events, r.boardings, r.peak_load) for r in found.collect()} == {("CC1", "Orange", 2, 6, 5), ("CC1", "Green", 0, 0, 0), ("CC2", "Green", 1, 6, 6)}


def test_failures_name_the_run_that_made_up(spark):
    at = lambda s: T(2024, 3, 5, 1, 0, s)
    rows = [
        (1, 1, "arrivals", D, at(1), None, "first try"), (2, 1, "arrivals", D, at(2), 4, None),
        (3, 1, "boardings", D, at(2), None, ""), (4, 2, "boardings", D, at(9), 0, None), (5, 3, "boardings", D, at(9), 7, None),
    ]
    requests = spark.createDataFrame(rows, "request_id long, run_id long, feed string, request_date date, requested_at timestamp_ntz, rows_returned long, error string")
    assert [tuple(r) for r in feed_history.backfill_failures(requests).collect()] == [(1, "boardings", D, at(2), "", 0, ["arrivals"], 2)]


def test_drift_counts_each_key_once(spark):
    schema = "k int, v string"
    stored = spark.createDataFrame([(1, "a"), (2, None), (3, "c"), (4, "d")], schema)
    landed = spark.createDataFrame([(1, "a"), (2, None), (3, "x"), (5, "e")], schema)
    from pyspark.sql import functions as F

    assert [tuple(r) for r in feed_history.drift(stored, landed, ["k"], F.lit(D)).collect()] == [(D, 2, 1, 1, 1)]


def test_grid_reports_agree_with_each_other(spark, sf_small):
    by_route = grid_totals.monthly_block_ridership_by_route(spark, sf_small).toPandas()
    compared = grid_totals.ridership_source_comparison(spark, sf_small).toPandas()
    assert by_route["Riders"].sum() == compared["grid_riders"].sum() > 0
    reloaded = grid_totals.monthly_grid_reload(spark, sf_small)
    assert reloaded.count() == reloaded.select("RidershipDate", "Route", "BlockID").distinct().count() > 0
