"""Service reports over the loaded tables: punctuality, stop activity, vehicle hours.

These read the keyed target tables as they stand.  Grouping keys that are
free text from the vendor (route, status) are trimmed and case-folded here,
while the tables keep the text exactly as sent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.session import table_path
from ridelake.sources.landed import read_stored
from ridelake.tables import ARRIVALS, BOARDINGS, RUNTIMES

# Punctuality classes of the on-time report, as they read after trimming and lower-casing.
ON_TIME, EARLY, LATE, MISSED = "on time", "early", "late", "missed"


def on_time_share(arrivals: DataFrame) -> DataFrame:
    """Per route and service day: arrivals by punctuality class and the on-time share.

    The share is on-time over on-time, early and late arrivals (missed and
    unknown statuses are counted but not part of it); null when none.  One
    aggregation, combined map-side before the shuffle.
    """
    status = F.lower(F.trim(F.col("on_time_status")))
    route = F.upper(F.trim(F.col("route")))
    per_day = arrivals.groupBy(route.alias("route"), "date").agg(
        F.count(F.lit(1)).alias("arrivals"),
        F.count_if(status == ON_TIME).alias("on_time"),
        F.count_if(status == EARLY).alias("early"),
        F.count_if(status == LATE).alias("late"),
        F.count_if(status == MISSED).alias("missed"),
    )
    timed = F.col("on_time") + F.col("early") + F.col("late")
    return per_day.withColumn("on_time_share", F.when(timed > 0, F.col("on_time") / timed))


def stop_daily_activity(boardings: DataFrame) -> DataFrame:
    """Per stop and day: stop events, boardings and alightings (null counts skipped).

    A transfer stop served by every route holds a large share of the events;
    partial aggregation folds its rows per task before the shuffle.
    """
    return boardings.groupBy("stop", F.to_date("datetime").alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.coalesce(F.sum("boardings"), F.lit(0)).cast("bigint").alias("boardings"),
        F.coalesce(F.sum("alightings"), F.lit(0)).cast("bigint").alias("alightings"),
    )


def bus_daily_hours(runtimes: DataFrame) -> DataFrame:
    """Per bus and start day: runs, runs with a usable end time, and their hours in service."""
    seconds = F.timestamp_diff("SECOND", F.col("starttime"), F.col("endtime"))
    usable = F.col("endtime").isNotNull() & (F.col("endtime") >= F.col("starttime"))
    return runtimes.groupBy("busid", F.to_date("starttime").alias("day")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(usable).alias("timed_runs"),
        (F.coalesce(F.sum(F.when(usable, seconds)), F.lit(0)) / 3600.0).alias("hours"),
    )


def arrival_on_time_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Punctuality per route and day from the stored arrivals."""
    return on_time_share(read_stored(spark, table_path(data_dir, "stored_arrivals"), ARRIVALS))


def boarding_stop_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boardings and alightings per stop and day from the stored stop ridership."""
    return stop_daily_activity(read_stored(spark, table_path(data_dir, "stored_boardings"), BOARDINGS))


def runtime_bus_daily_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs and hours in service per bus and day from the stored runtimes."""
    return bus_daily_hours(read_stored(spark, table_path(data_dir, "stored_runtimes"), RUNTIMES))
