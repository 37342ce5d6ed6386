"""Daily vendor feeds: gap detection, backfill, rebuild, staging and audits.

A backfill asks which days of a range have no stored row, reads only the
extracts landed for those request days, conforms and checks them, keeps one
row per key (the earliest request, then the last position in it: the effect of
loading days newest first with each load overwriting), and upserts the result
into the partitions the chosen rows carry.  Only the list of pending days ever
reaches the Spark driver.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.functions.calendar import date_spine, newest_first
from ridelake.operators.conform import REJECT_REASONS, conform_feed, distinct_positions
from ridelake.operators.merge import earliest_request_wins
from ridelake.operators.writes import path_exists, read_target, replace_table, stored_days, upsert
from ridelake.session import run_dir, table_path
from ridelake.sources.landed import read_feed, read_stored
from ridelake.tables import ARRIVAL_FEED, BOARDING_FEED, FEEDS, RUNTIME_FEED, FeedSpec

# The service quarter the landed extracts and stored tables cover.
QUARTER_START = dt.date(2024, 1, 1)
QUARTER_END = dt.date(2024, 3, 31)
# The day an operator force-reloads after the vendor corrected it.
RELOAD_DAY = dt.date(2024, 3, 5)


# ---------------------------------------------------------------- gap detection


def loaded_dates(table: DataFrame, column: str) -> DataFrame:
    """Distinct calendar days (column ``day``) of a date or timestamp column.

    Any other column type is an error: a text column would compare as text
    and silently mark no day as loaded.
    """
    kind = table.schema[column].dataType.typeName()
    if kind not in ("date", "timestamp", "timestamp_ntz"):
        raise TypeError(f"column {column!r} is {kind}, not a date or timestamp")
    return table.select(F.to_date(column).alias("day")).filter(F.col("day").isNotNull()).distinct()


def loaded_days(table: DataFrame, spec: FeedSpec, start: dt.date, end: dt.date) -> DataFrame:
    """Distinct calendar days (column ``day``) of the table's key time within ``[start, end]``.

    The range filter is on the raw column, so it reaches the Parquet scan.
    """
    target = spec.target
    if target.derived_partition:
        time_col = [c for c in target.keys if c in ("datetime", "starttime")][0]
        lo = F.lit(dt.datetime.combine(start, dt.time())).cast("timestamp_ntz")
        hi = F.lit(dt.datetime.combine(end + dt.timedelta(days=1), dt.time())).cast("timestamp_ntz")
        in_range = (F.col(time_col) >= lo) & (F.col(time_col) < hi)
    else:
        time_col = target.partition_col
        in_range = F.col(time_col).between(F.lit(start), F.lit(end))
    return loaded_dates(table.filter(in_range), time_col)


def pending_days(
    spark: SparkSession,
    table: DataFrame,
    spec: FeedSpec,
    start: dt.date,
    end: dt.date,
    force: bool = False,
) -> DataFrame:
    """Days of ``[start, end]`` with no row in ``table`` (every day with ``force``), column ``day``.

    One row marks a day as loaded, however few it has; a day with no service
    therefore stays pending.  Empty when ``end`` is before ``start``.
    """
    spine = date_spine(spark, start, end)
    if force:
        return spine
    # The loaded days are at most the range's length, so broadcasting them is bounded.
    return spine.join(F.broadcast(loaded_days(table, spec, start, end)), "day", "left_anti")


def days_to_request(
    spark: SparkSession, target_path: str, spec: FeedSpec, start: dt.date, end: dt.date, force: bool = False
) -> list[dt.date]:
    """The pending days of a stored table, newest first.

    The table is partitioned by the day of its key, so its folders tell which
    days are loaded and no row is read.
    """
    loaded = set() if force else set(stored_days(spark, target_path, spec.target))
    days = [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]
    return [d for d in reversed(days) if d not in loaded]


# ---------------------------------------------------------------- offered and chosen rows


def offered_rows(spark: SparkSession, feed_path: str, spec: FeedSpec, days=None) -> DataFrame:
    """Conformed extract rows of the given request days (all days when ``None``), with ``reason``."""
    return conform_feed(read_feed(spark, feed_path, spec, days), spec)


def valid_rows(offered: DataFrame) -> DataFrame:
    return offered.filter(F.col("reason").isNull()).drop("reason")


def rejected_rows(offered: DataFrame) -> DataFrame:
    """One row per failing extract position with its first failed check."""
    return distinct_positions(offered.filter(F.col("reason").isNotNull())).select(
        "request_date", "load_seq", "reason"
    )


def chosen_rows(offered: DataFrame, spec: FeedSpec) -> DataFrame:
    """One valid row per key: the earliest request, then the highest position."""
    return with_origin(earliest_request_wins(valid_rows(offered), spec.target.keys), spec)


def with_origin(rows: DataFrame, spec: FeedSpec) -> DataFrame:
    """The target's columns and the extract position each row came from, as tracked tables store it."""
    position = [F.col("request_date").alias("_request_date"), F.col("load_seq").alias("_load_seq")]
    return rows.select(*spec.target.columns, *position)


def quarantine(spark: SparkSession, offered: DataFrame, spec: FeedSpec, path: str) -> None:
    """Appends failing extract positions with their reason to the table at ``path``, each position once."""
    rejected = rejected_rows(offered).withColumn("feed", F.lit(spec.feed))
    if path_exists(spark, path):
        known = spark.read.schema(rejected.schema).parquet(path).select("feed", "request_date", "load_seq")
        rejected = rejected.join(known, ["feed", "request_date", "load_seq"], "left_anti")
    rejected.select("request_date", "load_seq", "reason", "feed").write.mode("append").partitionBy("feed").parquet(path)


@dataclass
class BackfillRun:
    """What one backfill did: days requested, rows offered (staged), partitions rewritten.

    ``rejects`` counts the offered rows per failed check, copies from repeated
    landings included; it is observed while the rows are staged.
    """

    pending: list[dt.date]
    offered: DataFrame
    partitions: list
    rejects: dict[str, int]


def staged_with_rejects(offered: DataFrame, path: str) -> tuple[DataFrame, dict[str, int]]:
    """Stores offered rows at ``path`` and counts the rejected ones per reason in the same pass."""
    seen = Observation()
    counts = [F.count_if(F.col("reason") == r).alias(r) for r in REJECT_REASONS]
    offered.observe(seen, *counts).write.mode("overwrite").parquet(path)
    return offered.sparkSession.read.schema(offered.schema).parquet(path), seen.get


def run_backfill(
    spark: SparkSession,
    feed_path: str,
    target_path: str,
    spec: FeedSpec,
    start: dt.date,
    end: dt.date,
    force: bool,
    staging: str,
    quarantine_path: str | None = None,
) -> BackfillRun:
    """Backfills the table at ``target_path`` from the extracts at ``feed_path``.

    Creates the table if missing, adds failing rows to ``quarantine_path``
    with their reason, and rewrites only the partitions
    whose days the chosen rows carry, which may be days outside the request
    when a row came late.  A repeated run changes nothing; a run stopped
    midway is completed by rerunning with ``force``.
    """
    pending = days_to_request(spark, target_path, spec, start, end, force)
    if not pending:
        nothing = offered_rows(spark, feed_path, spec, []).filter("false")
        return BackfillRun(pending=[], offered=nothing, partitions=[], rejects=dict.fromkeys(REJECT_REASONS, 0))
    staged, rejects = staged_with_rejects(offered_rows(spark, feed_path, spec, pending), f"{staging}/offered")
    if quarantine_path and any(rejects.values()):
        quarantine(spark, staged, spec, quarantine_path)
    parts = upsert(spark, chosen_rows(staged, spec), target_path, spec.target)
    return BackfillRun(pending=pending, offered=staged, partitions=parts, rejects=rejects)


def seed_target(spark: SparkSession, stored_path: str, target_path: str, spec: FeedSpec) -> None:
    """Lays a delivered snapshot of a target table out as a partitioned table to load into."""
    replace_table(read_stored(spark, stored_path, spec.target), target_path, spec.target)


# ---------------------------------------------------------------- query entry points


def _stored(spark: SparkSession, data_dir: str, spec: FeedSpec) -> DataFrame:
    return read_stored(spark, table_path(data_dir, spec.stored_table), spec.target)


def _pending_query(spark: SparkSession, data_dir: str, spec: FeedSpec) -> DataFrame:
    days = pending_days(spark, _stored(spark, data_dir, spec), spec, QUARTER_START, QUARTER_END)
    return newest_first(days).select("day", "rank")


def arrival_pending_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarter days with no stored arrival row, newest first with a gap-free rank."""
    return _pending_query(spark, data_dir, ARRIVAL_FEED)


def runtime_pending_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarter days on which no stored vehicle run starts, newest first."""
    return _pending_query(spark, data_dir, RUNTIME_FEED)


def boarding_pending_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarter days with no stored stop boarding event, newest first."""
    return _pending_query(spark, data_dir, BOARDING_FEED)


def _backfill_query(
    spark: SparkSession, data_dir: str, spec: FeedSpec, start: dt.date, end: dt.date, force: bool
) -> DataFrame:
    run = run_dir(spark, f"{spec.feed}-backfill")
    target = f"{run}/{spec.target.name}"
    seed_target(spark, table_path(data_dir, spec.stored_table), target, spec)
    run_backfill(
        spark,
        table_path(data_dir, spec.feed_table),
        target,
        spec,
        start,
        end,
        force,
        staging=f"{run}/staging",
        quarantine_path=f"{run}/quarantine",
    )
    return read_target(spark, target, spec.target)


def arrival_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads arrival extracts for quarter days missing from the table; the whole table after."""
    return _backfill_query(spark, data_dir, ARRIVAL_FEED, QUARTER_START, QUARTER_END, False)


def arrival_backfill_forced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reloads arrival extracts for every quarter day; the whole table after."""
    return _backfill_query(spark, data_dir, ARRIVAL_FEED, QUARTER_START, QUARTER_END, True)


def arrival_reload_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Force-reloads one corrected day of arrivals; the whole table after."""
    return _backfill_query(spark, data_dir, ARRIVAL_FEED, RELOAD_DAY, RELOAD_DAY, True)


def runtime_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads vehicle run extracts for quarter days missing from the table; the whole table after."""
    return _backfill_query(spark, data_dir, RUNTIME_FEED, QUARTER_START, QUARTER_END, False)


def runtime_backfill_forced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reloads vehicle run extracts for every quarter day; the whole table after."""
    return _backfill_query(spark, data_dir, RUNTIME_FEED, QUARTER_START, QUARTER_END, True)


def boarding_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads stop boarding extracts for quarter days missing from the table; the whole table after."""
    return _backfill_query(spark, data_dir, BOARDING_FEED, QUARTER_START, QUARTER_END, False)


def boarding_backfill_forced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reloads stop boarding extracts for every quarter day; the whole table after."""
    return _backfill_query(spark, data_dir, BOARDING_FEED, QUARTER_START, QUARTER_END, True)


def _unforced_offer(spark: SparkSession, data_dir: str, spec: FeedSpec) -> tuple[DataFrame, DataFrame]:
    stored = _stored(spark, data_dir, spec)
    pending = pending_days(spark, stored, spec, QUARTER_START, QUARTER_END)
    return stored, offered_rows(spark, table_path(data_dir, spec.feed_table), spec, pending)


def _rejects_query(spark: SparkSession, data_dir: str, spec: FeedSpec) -> DataFrame:
    _, offered = _unforced_offer(spark, data_dir, spec)
    return rejected_rows(offered)


def arrival_load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival rows the unforced backfill offers but may not store, with the first failed check."""
    return _rejects_query(spark, data_dir, ARRIVAL_FEED)


def runtime_load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicle run rows the unforced backfill offers but may not store, with the first failed check."""
    return _rejects_query(spark, data_dir, RUNTIME_FEED)


def boarding_load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop boarding rows the unforced backfill offers but may not store, with the first failed check."""
    return _rejects_query(spark, data_dir, BOARDING_FEED)


def touched_partitions(stored: DataFrame, chosen: DataFrame, spec: FeedSpec) -> DataFrame:
    """Per partition day of the chosen rows: how many rows, and how many keys are new.

    The stored side is joined on its full key including the day, so when it
    is a day-partitioned table, dynamic partition pruning reads only the
    touched days.
    """
    keys = list(spec.target.keys)
    day = spec.target.partition_expr()
    stored_keys = stored.select(*keys).withColumn("date", day).withColumn("_stored", F.lit(True))
    joined = chosen.select(*keys).withColumn("date", day).join(stored_keys, list(dict.fromkeys([*keys, "date"])), "left")
    return joined.groupBy("date").agg(
        F.count(F.lit(1)).alias("chosen_rows"),
        F.count_if(F.col("_stored").isNull()).alias("new_rows"),
    )


def _touched_query(spark: SparkSession, data_dir: str, spec: FeedSpec) -> DataFrame:
    stored, offered = _unforced_offer(spark, data_dir, spec)
    return touched_partitions(stored, chosen_rows(offered, spec), spec)


def arrival_touched_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates whose arrival partitions the unforced backfill rewrites, with chosen and new row counts."""
    return _touched_query(spark, data_dir, ARRIVAL_FEED)


def runtime_touched_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start days whose runtime partitions the unforced backfill rewrites, with row counts."""
    return _touched_query(spark, data_dir, RUNTIME_FEED)


def boarding_touched_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event days whose stop ridership partitions the unforced backfill rewrites, with row counts."""
    return _touched_query(spark, data_dir, BOARDING_FEED)


def _rebuild_query(spark: SparkSession, data_dir: str, spec: FeedSpec) -> DataFrame:
    run = run_dir(spark, f"{spec.feed}-rebuild")
    target = f"{run}/{spec.target.name}"
    offered = offered_rows(spark, table_path(data_dir, spec.feed_table), spec)
    replace_table(chosen_rows(offered, spec), target, spec.target)
    return read_target(spark, target, spec.target)


def arrival_history_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuilds the arrivals table from every landed extract, as after losing it."""
    return _rebuild_query(spark, data_dir, ARRIVAL_FEED)


def runtime_history_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuilds the runtimes table from every landed extract."""
    return _rebuild_query(spark, data_dir, RUNTIME_FEED)


def boarding_history_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuilds the stop ridership table from every landed extract."""
    return _rebuild_query(spark, data_dir, BOARDING_FEED)


def stage_extracts(spark: SparkSession, feed_path: str, spec: FeedSpec, staging_path: str) -> None:
    """Lands extracts into a checked staging table partitioned by ``request_date``.

    One row per extract position; a re-landed repeat is one row.  Failing rows
    are kept with their ``reason`` in the same partition, so relanding a day
    replaces all of it, whether or not any of its rows is valid.
    """
    positions = distinct_positions(offered_rows(spark, feed_path, spec))
    (
        positions.hint("rebalance", "request_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("request_date")
        .parquet(staging_path)
    )


def _staging_query(spark: SparkSession, data_dir: str, spec: FeedSpec) -> DataFrame:
    run = run_dir(spark, f"{spec.feed}-staging")
    path = f"{run}/staging"
    stage_extracts(spark, table_path(data_dir, spec.feed_table), spec, path)
    return read_staging(spark, path, spec)


def read_staging(spark: SparkSession, path: str, spec: FeedSpec) -> DataFrame:
    """The valid rows of a staging table: ``request_date, load_seq`` and the target's columns."""
    schema = T.StructType(
        [T.StructField("request_date", T.DateType()), T.StructField("load_seq", T.LongType())]
        + spec.target.schema.fields
    )
    rows = spark.read.schema(T.StructType([*schema.fields, T.StructField("reason", T.StringType())])).parquet(path)
    return rows.filter(F.col("reason").isNull()).select(*schema.fieldNames())


def arrival_extract_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid arrival extract rows in the table's column names, one per extract position."""
    return _staging_query(spark, data_dir, ARRIVAL_FEED)


def runtime_extract_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid vehicle run extract rows in the table's column names, one per extract position."""
    return _staging_query(spark, data_dir, RUNTIME_FEED)


def boarding_extract_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid stop boarding extract rows in the table's column names, one per extract position."""
    return _staging_query(spark, data_dir, BOARDING_FEED)


# ---------------------------------------------------------------- extract audits


def _all_feeds(spark: SparkSession, data_dir: str, build) -> DataFrame:
    parts = [
        build(spark.read.schema(spec.schema).parquet(table_path(data_dir, spec.feed_table)), spec).withColumn(
            "feed", F.lit(spec.feed)
        )
        for spec in FEEDS.values()
    ]
    return reduce(DataFrame.unionByName, parts)


def feed_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract positions that came under a request for another day than their own."""

    def build(df: DataFrame, spec: FeedSpec) -> DataFrame:
        rows = df.select("request_date", "load_seq", spec.row_day().alias("row_day"))
        rows = rows.filter(F.col("row_day").isNotNull() & (F.col("row_day") != F.col("request_date")))
        # Dedupe positions map-side first, then count them per request and row day.
        per_pos = rows.distinct()
        return per_pos.groupBy("request_date", "row_day").agg(F.count(F.lit(1)).alias("rows"))

    return _all_feeds(spark, data_dir, build).select("feed", "request_date", "row_day", "rows")


def relanded_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request days whose extract was landed more than once, per feed."""

    def build(df: DataFrame, spec: FeedSpec) -> DataFrame:
        per_pos = df.groupBy("request_date", "load_seq").agg(F.count(F.lit(1)).alias("n"))
        per_day = per_pos.groupBy("request_date").agg(
            F.max("n").alias("landings"), F.count(F.lit(1)).alias("positions")
        )
        return per_day.filter(F.col("landings") > 1)

    return _all_feeds(spark, data_dir, build).select("feed", "request_date", "landings", "positions")


# Text stand-ins for a missing value that loads turn into null.
TEXT_NULL_FORMS = ("NaT", "nan", "")


def feed_null_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and column: real nulls and text stand-ins over distinct extract positions."""

    def build(df: DataFrame, spec: FeedSpec) -> DataFrame:
        columns = [f for f in spec.schema.fields if f.name not in ("request_date", "load_seq")]
        # One bit per column, so that repeated positions are removed without shuffling the values.
        bits = lambda tests: reduce(Column.bitwiseOR, [F.shiftleft(F.coalesce(t, F.lit(False)).cast("long"), i) for i, t in enumerate(tests)])
        nulls = bits([F.col(f.name).isNull() for f in columns])
        stand_ins = bits([F.col(f.name).isin(*TEXT_NULL_FORMS) if f.dataType.typeName() == "string" else F.lit(False) for f in columns])
        flags = distinct_positions(df.select("request_date", "load_seq", nulls.alias("n"), stand_ins.alias("t")))
        counts = [F.count_if(F.getbit(c, F.lit(i)) == 1).alias(f"{c}{i}") for i in range(len(columns)) for c in "nt"]
        wide = flags.agg(F.count(F.lit(1)).alias("positions"), *counts)
        stack = ", ".join(f"'{f.name}', n{i}, t{i}" for i, f in enumerate(columns))
        return wide.selectExpr(
            "positions", f"stack({len(columns)}, {stack}) as (`column`, nulls, text_nulls)"
        )

    return _all_feeds(spark, data_dir, build).select("feed", "column", "nulls", "text_nulls", "positions")


# ---------------------------------------------------------------- the daily entry point


def backfill_report(
    spark: SparkSession, run: BackfillRun, spec: FeedSpec, start: dt.date, end: dt.date
) -> DataFrame:
    """Per range day what one feed's backfill did: already loaded, loaded, or no extract."""
    counts = run.offered.groupBy("request_date").agg(
        F.count_distinct("load_seq").alias("offered_rows"),
        F.count_distinct(F.when(F.col("reason").isNotNull(), F.col("load_seq"))).alias("rejected_rows"),
    )
    pending = spark.createDataFrame([(d,) for d in run.pending], "day date").withColumn("_pending", F.lit(True))
    spine = date_spine(spark, start, end).join(F.broadcast(pending), "day", "left")
    joined = spine.join(counts.withColumnRenamed("request_date", "day"), "day", "left")
    is_pending = F.coalesce(F.col("_pending"), F.lit(False))
    action = (
        F.when(~is_pending, F.lit("already_loaded"))
        .when(F.coalesce(F.col("offered_rows"), F.lit(0)) > 0, F.lit("loaded"))
        .otherwise(F.lit("no_extract"))
    )
    zero = F.lit(0).cast("bigint")
    return joined.select(
        F.lit(spec.feed).alias("feed"),
        "day",
        action.alias("action"),
        F.when(is_pending, F.coalesce("offered_rows", zero)).otherwise(zero).alias("offered_rows"),
        F.when(is_pending, F.coalesce("rejected_rows", zero)).otherwise(zero).alias("rejected_rows"),
    )


def backfill_all(
    spark: SparkSession,
    feed_paths: dict[str, str],
    target_paths: dict[str, str],
    start: dt.date,
    end: dt.date,
    staging: str,
    quarantine_path: str,
) -> tuple[DataFrame, dict[str, Exception]]:
    """Runs the three unforced backfills; one failing leaves the others loaded.

    Returns the per-feed, per-day report and the failures by feed.  Days that
    a failed feed still owes read ``failed``.
    """
    reports, failures = [], {}
    for name, spec in FEEDS.items():
        before = days_to_request(spark, target_paths[name], spec, start, end)
        try:
            run = run_backfill(
                spark,
                feed_paths[name],
                target_paths[name],
                spec,
                start,
                end,
                False,
                staging=f"{staging}/{name}",
                quarantine_path=quarantine_path,
            )
            reports.append(backfill_report(spark, run, spec, start, end))
        except Exception as err:  # a failed feed is reported, the others still load
            failures[name] = err
            zero = F.lit(0).cast("bigint")
            action = F.when(F.col("day").isin(before), "failed").otherwise("already_loaded")
            days = date_spine(spark, start, end).select(F.lit(name).alias("feed"), "day", action.alias("action"))
            reports.append(days.withColumns({"offered_rows": zero, "rejected_rows": zero}))
    return reduce(DataFrame.unionByName, reports), failures


def feed_backfill_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily entry point over the quarter: what each feed's backfill did per day."""
    run = run_dir(spark, "backfill-all")
    targets = {}
    for name, spec in FEEDS.items():
        targets[name] = f"{run}/{spec.target.name}"
        seed_target(spark, table_path(data_dir, spec.stored_table), targets[name], spec)
    feeds = {name: table_path(data_dir, spec.feed_table) for name, spec in FEEDS.items()}
    report, failures = backfill_all(spark, feeds, targets, QUARTER_START, QUARTER_END, f"{run}/staging", f"{run}/quarantine")
    store_failures(spark, failures, f"{run}/failures")
    return report


def store_failures(spark: SparkSession, failures: dict[str, Exception], path: str) -> None:
    """Appends what stopped each failed feed (``feed``, ``error``, ``failed_at``) to the table at ``path``, and logs it."""
    for feed, err in failures.items():
        logging.getLogger(__name__).error("backfill of %s failed", feed, exc_info=err)
    rows = spark.createDataFrame([(feed, f"{type(err).__name__}: {err}") for feed, err in failures.items()], "feed string, error string")
    rows.withColumn("failed_at", F.localtimestamp()).write.mode("append").parquet(path)



def arrival_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival keys that two or more different stops share among valid extract rows.

    The table key omits the stop, so such rows collapse into one on load.
    A null stop counts as one value.
    """
    offered = offered_rows(spark, table_path(data_dir, ARRIVAL_FEED.feed_table), ARRIVAL_FEED)
    valid = distinct_positions(valid_rows(offered))
    keys = list(ARRIVAL_FEED.target.keys)
    per_key = valid.groupBy(*keys).agg(
        F.count_distinct(F.struct("stop")).alias("stops"),
        F.count(F.lit(1)).alias("rows"),
    )
    return per_key.filter(F.col("stops") >= 2).select(*keys, "stops", "rows")
