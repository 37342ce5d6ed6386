"""An upsert that was stopped while replacing partitions loses no stored row; repeats add nothing."""

import datetime as dt
import os
import shutil

import pytest

from ridelake.operators import writes
from ridelake.plans.feeds import quarantine, read_staging, stage_extracts
from ridelake.tables import RUNTIME_FEED, RUNTIMES

D, T = dt.date, dt.datetime


def _runs(spark, *rows):
    return spark.createDataFrame([(b, "Green", T(2024, 3, d, 8), T(2024, 3, d, h)) for b, d, h in rows], RUNTIMES.schema)


def test_next_upsert_finishes_a_stopped_one(spark, scratch, monkeypatch):
    path = f"{scratch}/runtimes"
    writes.upsert(spark, _runs(spark, ("CC1", 1, 9), ("CC2", 1, 9), ("CC3", 2, 9)), path, RUNTIMES)

    def stopped(df, path, spec):
        # The folder of a touched day is gone and its new rows are not in yet.
        shutil.rmtree(f"{path}/start_day=2024-03-01")
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(writes, "replace_partitions", stopped)
        with pytest.raises(KeyboardInterrupt):
            writes.upsert(spark, _runs(spark, ("CC1", 1, 10)), path, RUNTIMES)
    writes.upsert(spark, _runs(spark, ("CC4", 3, 9)), path, RUNTIMES)
    rows = {r.busid: r.endtime.hour for r in writes.read_target(spark, path, RUNTIMES).collect()}
    assert rows == {"CC1": 10, "CC2": 9, "CC3": 9, "CC4": 9}


def _offered(spark, path, rows):
    spark.createDataFrame(rows, RUNTIME_FEED.schema).write.mode("overwrite").parquet(path)


def test_relanded_day_replaces_its_staging_even_without_valid_rows(spark, scratch):
    feed, staging = f"{scratch}/feed", f"{scratch}/staging"
    good = (D(2024, 3, 1), 1, "Green", "CC1", T(2024, 3, 1, 8), None)
    other = (D(2024, 3, 2), 1, "Green", "CC1", T(2024, 3, 2, 8), None)
    bad = (D(2024, 3, 1), 1, "Green", None, T(2024, 3, 1, 8), None)
    _offered(spark, feed, [good, other])
    stage_extracts(spark, feed, RUNTIME_FEED, staging)
    _offered(spark, feed, [bad])
    stage_extracts(spark, feed, RUNTIME_FEED, staging)
    assert [r.request_date for r in read_staging(spark, staging, RUNTIME_FEED).collect()] == [D(2024, 3, 2)]


def test_each_position_is_quarantined_once(spark, scratch):
    offered = spark.createDataFrame([(D(2024, 3, 1), 7, "null_key")], "request_date date, load_seq long, reason string")
    for _ in range(2):
        quarantine(spark, offered, RUNTIME_FEED, f"{scratch}/quarantine")
    assert spark.read.parquet(f"{scratch}/quarantine").count() == 1


def test_upserts_leave_no_folder_behind(spark, scratch):
    path = f"{scratch}/runtimes"
    for day in (1, 2, 1):
        writes.upsert(spark, _runs(spark, ("CC1", day, 9)), path, RUNTIMES)
    assert os.listdir(scratch) == ["runtimes"]


def test_supplied_columns_overwrite_and_others_stay(spark, scratch):
    path = f"{scratch}/runtimes"
    writes.upsert(spark, _runs(spark, ("CC1", 1, 9), ("CC2", 1, 9), ("CC3", 2, 9)), path, RUNTIMES)
    rows = [("CC1", T(2024, 3, 1, 8), None), ("CC4", T(2024, 3, 1, 8), T(2024, 3, 1, 10))]
    given = spark.createDataFrame(rows, "busid string, starttime timestamp_ntz, endtime timestamp_ntz")
    assert writes.upsert_supplied(spark, given, path, RUNTIMES) == [D(2024, 3, 1)]
    found = {r.busid: (r.route, r.endtime and r.endtime.hour) for r in writes.read_target(spark, path, RUNTIMES).collect()}
    assert found == {"CC1": ("Green", None), "CC2": ("Green", 9), "CC3": ("Green", 9), "CC4": (None, 10)}
