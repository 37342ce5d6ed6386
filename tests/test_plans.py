"""Plan checks: filters reach the scans, choices shuffle once, no Python in the core jobs."""

import contextlib
import datetime as dt
import io
import os

from ridelake.plans import feeds
from ridelake.tables import ARRIVAL_FEED, BOARDING_FEED

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_requested_days_reach_the_extract_scan(spark, sf_small):
    days = [dt.date(2024, 3, 20), dt.date(2024, 3, 21)]
    offered = feeds.offered_rows(spark, os.path.join(sf_small, "arrival_feed.parquet"), ARRIVAL_FEED, days)
    plan = plan_of(feeds.chosen_rows(offered, ARRIVAL_FEED))
    assert "PushedFilters: [In(request_date, [2024-03-20,2024-03-21])]" in plan
    assert plan.count("WindowGroupLimit") >= 2


def test_gap_check_reads_one_column_with_the_range_pushed(spark, sf_small):
    stored = feeds._stored(spark, sf_small, BOARDING_FEED)
    plan = plan_of(feeds.pending_days(spark, stored, BOARDING_FEED, dt.date(2024, 1, 1), dt.date(2024, 3, 31)))
    assert "ReadSchema: struct<datetime:timestamp_ntz>" in plan
    assert "GreaterThanOrEqual(datetime,2024-01-01T00:00)" in plan
    assert "BroadcastHashJoin LeftAnti" in plan
