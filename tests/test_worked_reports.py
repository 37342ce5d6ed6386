"""Worked cases of the punctuality, activity and extract reports; expected rows are written out by hand."""

import datetime as dt
import os

import pytest

from ridelake.plans import feeds, reports
from ridelake.tables import ARRIVALS, BOARDINGS, RUNTIMES

D, T = dt.date, dt.datetime


def test_on_time_share_leaves_out_missed_and_unknown(spark):
    visit = lambda route, status, day=1: (D(2024, 3, day), route, "A", "O_1", None, None, None, None, status, "CC1")
    rows = [visit("Orange", "On Time"), visit(" orange ", "ON TIME "), visit("ORANGE", "early"), visit("Orange", "Late"), visit("Orange", "Missed"), visit("Orange", None), visit("Orange", "missed", day=2)]
    found = reports.on_time_share(spark.createDataFrame(rows, ARRIVALS.schema)).collect()
    assert {tuple(r) for r in found} == {("ORANGE", D(2024, 3, 1), 6, 2, 1, 1, 1, 0.5), ("ORANGE", D(2024, 3, 2), 1, 0, 0, 0, 1, None)}


def test_stop_activity_skips_missing_counts(spark):
    event = lambda stop, day, on, off: ("CC1", "Orange", stop, None, None, T(2024, 3, day, 23, 59), on, off)
    rows = [event("A", 1, 3, 1), event("A", 1, None, 2), event("A", 2, None, None), event("B", 1, 4, 0)]
    found = reports.stop_daily_activity(spark.createDataFrame(rows, BOARDINGS.schema)).collect()
    assert {tuple(r) for r in found} == {("A", D(2024, 3, 1), 2, 3, 3), ("A", D(2024, 3, 2), 1, 0, 0), ("B", D(2024, 3, 1), 1, 4, 0)}


def test_bus_hours_count_runs_with_a_usable_end(spark):
    run = lambda start, end: ("CC1", "Orange", T(2024, 3, 1, start), end)
    rows = [run(8, T(2024, 3, 1, 9, 30)), run(10, None), run(12, T(2024, 3, 1, 11)), run(23, T(2024, 3, 2, 1))]
    (row,) = reports.bus_daily_hours(spark.createDataFrame(rows, RUNTIMES.schema)).collect()
    assert tuple(row) == ("CC1", D(2024, 3, 1), 4, 2, 3.5)


@pytest.fixture()
def extracts(spark, sf_small, scratch):
    """A folder with arrivals requested for two days, the first of them landed twice; the other feeds are empty."""
    for feed in ("runtime_feed", "boarding_feed"):
        spark.read.parquet(os.path.join(sf_small, f"{feed}.parquet")).limit(0).write.parquet(os.path.join(scratch, f"{feed}.parquet"))
    schema = spark.read.parquet(os.path.join(sf_small, "arrival_feed.parquet")).schema
    first, second = D(2024, 3, 1), D(2024, 3, 2)
    positions = [(first, 1, first), (first, 2, second), (first, 1, first), (first, 2, second), (second, 1, second), (second, 2, None), (second, 3, first), (second, 4, first)]
    rows = [(asked, seq, day, "Orange", *[None] * (len(schema) - 4)) for asked, seq, day in positions]
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(scratch, "arrival_feed.parquet"))
    return scratch


def test_late_rows_count_each_position_once(spark, extracts):
    found = {tuple(r)[1:] for r in feeds.feed_late_rows(spark, extracts).collect()}
    assert found == {(D(2024, 3, 1), D(2024, 3, 2), 1), (D(2024, 3, 2), D(2024, 3, 1), 2)}


def test_relanded_days_name_their_landings(spark, extracts):
    found = {tuple(r)[1:] for r in feeds.relanded_extracts(spark, extracts).collect()}
    assert found == {(D(2024, 3, 1), 2, 2)}
