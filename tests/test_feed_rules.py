"""Worked cases for gap detection and keyed upserts, on small tables built here."""

import datetime as dt
import os

from pyspark.sql import functions as F

from ridelake.functions.calendar import newest_first
from ridelake.operators.merge import earliest_request_wins, merge_rows, merge_supplied
from ridelake.operators.writes import read_target, upsert
from ridelake.plans.feeds import pending_days, run_backfill
from ridelake.tables import BOARDING_FEED, RUNTIME_FEED, RUNTIMES

D = dt.date
T = dt.datetime


def _runtimes(spark, rows):
    return spark.createDataFrame(rows, RUNTIMES.schema)


def test_pending_days_gaps_forced_and_inverted(spark):
    stored = _runtimes(spark, [("CC1", "Orange", T(2022, 3, 2, 23, 59), None), ("CC1", "Orange", T(2022, 3, 9), None)])
    days = newest_first(pending_days(spark, stored, RUNTIME_FEED, D(2022, 3, 1), D(2022, 3, 4)))
    assert [(r.day, r.rank) for r in days.orderBy("rank").collect()] == [
        (D(2022, 3, 4), 1),
        (D(2022, 3, 3), 2),
        (D(2022, 3, 1), 3),
    ]
    forced = pending_days(spark, stored, RUNTIME_FEED, D(2022, 3, 1), D(2022, 3, 4), force=True)
    assert forced.count() == 4
    assert pending_days(spark, stored, RUNTIME_FEED, D(2022, 3, 4), D(2022, 3, 1)).count() == 0


def test_merge_overwrites_with_null_and_deletes_nothing(spark):
    schema = "k string, v int"
    current = spark.createDataFrame([("k", 5), ("j", 1)], schema)
    incoming = spark.createDataFrame([("k", None)], schema)
    assert sorted(merge_rows(current, incoming, ["k"]).collect()) == sorted([("j", 1), ("k", None)])


def test_merge_of_key_only_row_changes_nothing(spark):
    current = spark.createDataFrame([("k", 5, "a")], "k string, v int, w string")
    assert merge_supplied(current, spark.createDataFrame([("k",)], "k string"), ["k"]).collect() == [("k", 5, "a")]
    supplied = spark.createDataFrame([("k", None)], "k string, v int")
    assert merge_supplied(current, supplied, ["k"]).collect() == [("k", None, "a")]


def test_repeat_in_batch_keeps_the_last_position_of_the_earliest_request(spark):
    rows = spark.createDataFrame(
        [(D(2022, 3, 2), 1, "k", 1), (D(2022, 3, 2), 2, "k", 2), (D(2022, 3, 3), 9, "k", 3)],
        "request_date date, load_seq long, k string, v int",
    )
    assert [r.v for r in earliest_request_wins(rows, ["k"]).collect()] == [2]


def _feed_rows(spark, path, rows):
    spark.createDataFrame(rows, RUNTIME_FEED.schema).write.mode("overwrite").parquet(path)


def test_backfill_is_idempotent_and_keeps_untouched_partitions(spark, scratch):
    target = f"{scratch}/runtimes"
    feed = f"{scratch}/runtime_feed"
    stored = [
        ("CC1", "Orange", T(2022, 3, 1, 8), T(2022, 3, 1, 9)),
        ("CC2", "Green", T(2022, 3, 3, 8), T(2022, 3, 3, 9)),
    ]
    upsert(spark, _runtimes(spark, stored), target, RUNTIMES)
    _feed_rows(
        spark,
        feed,
        [
            # request for 03-02 carries a late row for 03-01 that replaces a stored key
            (D(2022, 3, 2), 1, "Orange", "CC1", T(2022, 3, 1, 8), None),
            (D(2022, 3, 2), 2, "Orange", "CC3", T(2022, 3, 2, 7), T(2022, 3, 2, 8)),
            (D(2022, 3, 2), 3, "Orange", "CC3", T(2022, 3, 2, 7), T(2022, 3, 2, 9)),
            (D(2022, 3, 2), 4, "Orange", None, T(2022, 3, 2, 7), None),
            (D(2022, 3, 2), 5, "Orange", "CC12345678901", T(2022, 3, 2, 7), None),
            # a loaded day is not requested without force
            (D(2022, 3, 3), 1, "Green", "CC2", T(2022, 3, 3, 8), None),
        ],
    )
    quarantine = f"{scratch}/quarantine"
    run = run_backfill(spark, feed, target, RUNTIME_FEED, D(2022, 3, 1), D(2022, 3, 4), False, f"{scratch}/s1", quarantine)
    assert run.pending == [D(2022, 3, 4), D(2022, 3, 2)]
    after = sorted(read_target(spark, target, RUNTIMES).collect())
    assert after == sorted(
        [
            ("CC1", "Orange", T(2022, 3, 1, 8), None),
            ("CC2", "Green", T(2022, 3, 3, 8), T(2022, 3, 3, 9)),
            ("CC3", "Orange", T(2022, 3, 2, 7), T(2022, 3, 2, 9)),
        ]
    )
    reasons = {r.load_seq: r.reason for r in spark.read.parquet(quarantine).collect()}
    assert reasons == {4: "null_key", 5: "too_long"}
    again = run_backfill(spark, feed, target, RUNTIME_FEED, D(2022, 3, 1), D(2022, 3, 4), False, f"{scratch}/s2")
    assert again.pending == [D(2022, 3, 4)]
    assert sorted(read_target(spark, target, RUNTIMES).collect()) == after
    forced = run_backfill(spark, feed, target, RUNTIME_FEED, D(2022, 3, 1), D(2022, 3, 4), True, f"{scratch}/s3")
    assert forced.pending == [D(2022, 3, 4), D(2022, 3, 3), D(2022, 3, 2), D(2022, 3, 1)]
    final = sorted(read_target(spark, target, RUNTIMES).collect())
    assert ("CC2", "Green", T(2022, 3, 3, 8), None) in final and len(final) == 3


def test_result_does_not_depend_on_input_partitioning(spark):
    rows = [(D(2022, 3, 1 + i % 3), i, "v", "r", "s", None, None, T(2022, 3, 1, i % 5), i, i) for i in range(60)]
    df = spark.createDataFrame(rows, BOARDING_FEED.schema)
    keys = list(BOARDING_FEED.target.keys)
    a = earliest_request_wins(df.withColumnRenamed("entries", "boardings"), keys).collect()
    b = earliest_request_wins(df.repartition(7, "load_seq").withColumnRenamed("entries", "boardings"), keys).collect()
    assert sorted(a) == sorted(b)
    assert len(a) == 5 and all(r.request_date == D(2022, 3, 1) for r in a)


def test_pending_and_loaded_days_split_the_range(spark):
    from ridelake.plans.feeds import loaded_days

    stored = _runtimes(
        spark,
        [("CC1", "Orange", T(2022, 3, d, 23, 30), None) for d in (1, 4, 6)] + [("CC1", "Orange", T(2022, 2, 27), None)],
    )
    start, end = D(2022, 3, 1), D(2022, 3, 7)
    pending = {r.day for r in pending_days(spark, stored, RUNTIME_FEED, start, end).collect()}
    loaded = {r.day for r in loaded_days(stored, RUNTIME_FEED, start, end).collect()}
    assert pending.isdisjoint(loaded)
    assert pending | loaded == {start + dt.timedelta(days=i) for i in range(7)}


def test_gap_check_refuses_a_text_column(spark):
    import pytest

    from ridelake.plans.feeds import loaded_dates

    with pytest.raises(TypeError):
        loaded_dates(spark.createDataFrame([("2022-03-01",)], "d string"), "d")


def test_a_report_is_asked_for_the_filtered_days_only(spark, scratch):
    import pandas as pd

    from ridelake.sources.landed import report_source

    def fetch(day):
        open(f"{scratch}/{day}", "x").close()  # fails if a day is asked for twice
        return pd.DataFrame({"route": ["Orange", "Green"], "vehicle": ["CC1", "CC2"], "start_time": [T(day.year, day.month, day.day, 8)] * 2, "end_time": [None, None]})

    days = [D(2022, 3, d) for d in range(1, 8)]
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    try:
        spark.dataSource.register(report_source(RUNTIME_FEED, days, fetch))
        report = spark.read.format("runtimes_report").load()
        rows = report.filter((F.col("request_date") >= D(2022, 3, 6)) & (F.col("vehicle") == "CC2")).collect()
        assert report.filter(F.col("request_date") > D(2023, 1, 1)).count() == 0
    finally:
        spark.conf.unset("spark.sql.python.filterPushdown.enabled")
    assert sorted((r.request_date, r.load_seq, r.vehicle) for r in rows) == [(D(2022, 3, 6), 1, "CC2"), (D(2022, 3, 7), 1, "CC2")]
    assert sorted(os.listdir(scratch)) == ["2022-03-06", "2022-03-07"]


def test_append_unique_fails_on_a_repeated_key_and_skips_in_skip_mode(spark, scratch):
    import pytest

    from ridelake.operators.writes import KeyConflictError, append_unique
    from ridelake.tables import OPERATORS

    target = f"{scratch}/ops"
    first = spark.createDataFrame([("CC1", "Bus 11", "ORANGE", "O1", "Ann", D(2024, 1, 2), "AM")], OPERATORS.schema)
    append_unique(spark, first, target, OPERATORS, [F.lit(1)], f"{scratch}/a1")
    again = spark.createDataFrame(
        [
            ("CC1", "Bus 11", "ORANGE", "O1", "Ann", D(2024, 1, 2), "AM"),
            ("CC2", None, None, "B3", "Bea", D(2024, 1, 2), "PM"),
        ],
        OPERATORS.schema,
    )
    with pytest.raises(KeyConflictError):
        append_unique(spark, again, target, OPERATORS, [F.lit(1)], f"{scratch}/a2")
    assert read_target(spark, target, OPERATORS).count() == 1
    added = append_unique(spark, again, target, OPERATORS, [F.lit(1)], f"{scratch}/a3", on_conflict="skip")
    assert [r.Bus for r in added.collect()] == ["CC2"]
    assert read_target(spark, target, OPERATORS).count() == 2


def test_upsert_rewrites_only_touched_partitions(spark, scratch):
    import glob

    target = f"{scratch}/runtimes"
    stored = [
        ("CC1", "Orange", T(2022, 3, 1, 8), None),
        ("CC2", "Green", T(2022, 3, 2, 8), None),
    ]
    upsert(spark, _runtimes(spark, stored), target, RUNTIMES)
    before_1 = sorted(glob.glob(f"{target}/start_day=2022-03-01/*.parquet"))
    before_2 = sorted(glob.glob(f"{target}/start_day=2022-03-02/*.parquet"))
    parts = upsert(spark, _runtimes(spark, [("CC2", "Green", T(2022, 3, 2, 8), T(2022, 3, 2, 9))]), target, RUNTIMES)
    assert parts == [D(2022, 3, 2)]
    assert sorted(glob.glob(f"{target}/start_day=2022-03-01/*.parquet")) == before_1
    assert sorted(glob.glob(f"{target}/start_day=2022-03-02/*.parquet")) != before_2
    assert sorted(read_target(spark, target, RUNTIMES).collect()) == sorted(
        [("CC1", "Orange", T(2022, 3, 1, 8), None), ("CC2", "Green", T(2022, 3, 2, 8), T(2022, 3, 2, 9))]
    )


def test_one_failing_feed_leaves_the_others_loaded(spark, sf_small, scratch):
    import os

    from ridelake.plans.feeds import backfill_all
    from ridelake.tables import FEEDS

    feeds = {name: os.path.join(sf_small, f"{spec.feed_table}.parquet") for name, spec in FEEDS.items()}
    feeds["runtimes"] = os.path.join(scratch, "no_such_extract")
    targets = {name: f"{scratch}/{spec.target.name}" for name, spec in FEEDS.items()}
    report, failures = backfill_all(spark, feeds, targets, D(2024, 3, 1), D(2024, 3, 3), f"{scratch}/s", f"{scratch}/q")
    assert list(failures) == ["runtimes"]
    actions = {(r.feed, r.action) for r in report.collect()}
    assert ("runtimes", "failed") in actions
    assert read_target(spark, targets["arrivals"], FEEDS["arrivals"].target).count() > 0
    assert read_target(spark, targets["boardings"], FEEDS["boardings"].target).count() > 0


def test_a_time_followed_by_a_line_end_is_rejected(spark):
    from ridelake.operators.conform import conform_feed
    from ridelake.tables import ARRIVAL_FEED

    visit = lambda at: (D(2024, 3, 1), 1, D(2024, 3, 1), "Orange", "A", "O_1", at, None, None, None, "CC1", None)
    rows = conform_feed(spark.createDataFrame([visit("08:00:00"), visit("08:00:00\n")], ARRIVAL_FEED.schema), ARRIVAL_FEED)
    assert [r.reason for r in rows.orderBy(F.length("scheduled_arrival_time")).collect()] == [None, "bad_time"]


def _landed_runs(spark, path, *rows):
    spark.createDataFrame([(D(2024, 3, d), i, "Green", bus, T(2024, 3, d, 8), None) for i, (bus, d) in enumerate(rows)], RUNTIME_FEED.schema).write.parquet(path)


def test_a_backfill_counts_its_rejects_and_asks_for_days_without_rows(spark, scratch):
    from ridelake.operators.writes import stored_days
    from ridelake.plans.feeds import run_backfill

    feed, target = f"{scratch}/feed", f"{scratch}/runtimes"
    _landed_runs(spark, feed, ("CC1", 1), (None, 1), ("a bus id that is far too long", 2), ("CC2", 3))
    assert stored_days(spark, target, RUNTIMES) == []
    load = lambda n, last: run_backfill(spark, feed, target, RUNTIME_FEED, D(2024, 3, 1), last, False, f"{scratch}/{n}")
    first = load(1, D(2024, 3, 2))
    assert first.rejects == {"null_key": 1, "bad_time": 0, "too_long": 1}
    # A folder alone, or one whose files hold no row, does not make a day loaded.
    os.makedirs(f"{target}/start_day=2024-03-03")
    spark.createDataFrame([], RUNTIMES.schema).coalesce(1).write.parquet(f"{target}/start_day=2024-03-02")
    assert stored_days(spark, target, RUNTIMES) == [D(2024, 3, 1)]
    assert load(2, D(2024, 3, 3)).pending == [D(2024, 3, 3), D(2024, 3, 2)]
    assert stored_days(spark, target, RUNTIMES) == [D(2024, 3, 1), D(2024, 3, 3)]
    again = load(3, D(2024, 3, 1))
    assert (again.pending, again.partitions, set(again.rejects.values())) == ([], [], {0})


def test_a_failed_feed_owes_its_pending_days_and_keeps_its_error(spark, scratch):
    from ridelake.plans import feeds
    from ridelake.tables import FEEDS

    targets = {name: f"{scratch}/{name}" for name in FEEDS}
    _landed_runs(spark, f"{scratch}/runs", ("CC1", 1))
    feeds.run_backfill(spark, f"{scratch}/runs", targets["runtimes"], RUNTIME_FEED, D(2024, 3, 1), D(2024, 3, 1), False, f"{scratch}/s")
    for name, spec in FEEDS.items():
        if name != "runtimes":
            spark.createDataFrame([], spec.schema).write.parquet(f"{scratch}/{name}-feed")
    paths = {name: f"{scratch}/{name}-feed" for name in FEEDS}  # the runtimes extract is missing
    report, failures = feeds.backfill_all(spark, paths, targets, D(2024, 3, 1), D(2024, 3, 2), f"{scratch}/staging", f"{scratch}/quarantine")
    actions = {(r.feed, r.day.day): r.action for r in report.collect()}
    assert actions == {("runtimes", 1): "already_loaded", ("runtimes", 2): "failed"} | {(f, d): "no_extract" for f in ("arrivals", "boardings") for d in (1, 2)}
    feeds.store_failures(spark, failures, f"{scratch}/failures")
    assert [(r.feed, "PATH_NOT_FOUND" in r.error) for r in spark.read.parquet(f"{scratch}/failures").collect()] == [("runtimes", True)]
