"""How the service ran: operators' punctuality, waiting times at stops, passengers on board."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.operators.conform import HH_MM_SS
from ridelake.session import table_path
from ridelake.sources.landed import read_stored
from ridelake.tables import ARRIVALS, BOARDINGS, OPERATORS, RUNTIMES

_DAY = 86_400


def operator_punctuality(roster: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Each rostered operator's on-time share over the visits of the bus, day and half they alone drove."""
    half = F.when(F.col("scheduled_arrival_time") < "12:00:00", "AM").otherwise("PM")
    timed = F.col("actual_arrival_time").isNotNull()
    visits = arrivals.groupBy(F.col("vehicle").alias("Bus"), F.col("date").alias("Date"), half.alias("Time_of_day")).agg(
        F.count("*").alias("visits"),
        F.count_if(timed).alias("timed"),
        F.count_if(timed & (F.lower(F.trim("on_time_status")) == "on time")).alias("on_time"),
    )
    crew = roster.groupBy("Bus", "Date", "Time_of_day").agg(F.collect_set("Operator").alias("crew"))
    driven = crew.join(visits, ["Bus", "Date", "Time_of_day"]).withColumn("alone", F.size("crew") == 1)
    own = lambda c: F.sum(F.when(F.col("alone"), F.col(c)).otherwise(0)).alias(c)
    totals = driven.select("*", F.explode("crew").alias("Operator")).groupBy("Operator")
    found = totals.agg(own("visits"), own("timed"), own("on_time"), F.sum(F.when(F.col("alone"), 0).otherwise(F.col("visits"))).alias("shared_visits"))
    share = F.when(F.col("timed") > 0, F.col("on_time") / F.col("timed"))
    return found.select("Operator", "visits", "timed", "on_time", share.alias("on_time_share"), "shared_visits")


def clock_seconds(clock: str) -> Column:
    """Seconds since midnight of an ``HH:mm:ss`` text column; null for anything else."""
    parts = F.split(clock, ":")
    return F.when(F.col(clock).rlike(HH_MM_SS), parts[0].cast("int") * 3600 + parts[1].cast("int") * 60 + parts[2].cast("int"))


def waiting_times(arrivals: DataFrame) -> DataFrame:
    """Mean seconds a rider who comes at any time waits, by the scheduled and by the actual gaps between buses."""
    rows = arrivals.filter(F.col("stop").isNotNull()).select("date", F.upper(F.trim("route")).alias("route"), "stop", clock_seconds("scheduled_arrival_time").alias("due"), clock_seconds("actual_arrival_time").alias("came"))
    late = F.when(F.col("due") - F.col("came") > _DAY // 2, _DAY).when(F.col("came") - F.col("due") > _DAY // 2, -_DAY).otherwise(0)
    times = F.explode(F.array(F.struct(F.lit(False).alias("actual"), F.col("due").alias("at")), F.struct(F.lit(True).alias("actual"), (F.col("came") + late).alias("at"))))
    group = ["date", "route", "stop"]
    rows = rows.select(*group, times.alias("t")).select(*group, "t.*")
    gap = F.col("at") - F.lag("at").over(Window.partitionBy(*group, "actual").orderBy(F.col("at").asc_nulls_last()))
    rows = rows.withColumn("gap", gap.cast("double"))
    wait = lambda which: F.sum(F.when(which, F.col("gap") * F.col("gap"))) / F.nullif(2 * F.sum(F.when(which, F.col("gap"))), F.lit(0.0))
    return rows.groupBy(*group).agg(
        F.count_if(~F.col("actual")).alias("visits"),
        F.count_if(F.col("actual") & F.col("at").isNotNull()).alias("arrived"),
        wait(~F.col("actual")).alias("scheduled_wait"),
        wait(F.col("actual")).alias("actual_wait"),
    )


def passenger_loads(runs: DataFrame, events: DataFrame) -> DataFrame:
    """Stop events, riders and peak load of every vehicle run.

    An event belongs to the latest run its vehicle started, if that run still
    lasts; a run without an end lasts until midnight.  Each month of a bus is
    put in order by itself, starting with the latest run of the months before.
    """
    run = F.struct("starttime", "endtime")
    starts = runs.select(F.col("busid").alias("bus"), F.col("starttime").alias("at"), run.alias("run"), F.lit(None).cast("long").alias("on"), F.lit(None).cast("long").alias("off"))
    count = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long")
    stops = events.select(F.col("vehicle").alias("bus"), F.col("datetime").alias("at"), F.lit(None).cast(starts.schema["run"].dataType).alias("run"), count("boardings").alias("on"), count("alightings").alias("off"))
    both = starts.unionByName(stops).withColumn("month", F.trunc("at", "month"))
    months = both.groupBy("bus", "month").agg(F.max("run").alias("run"))
    earlier = Window.partitionBy("bus").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = months.select("bus", "month", F.last("run", ignorenulls=True).over(earlier).alias("before"))
    order = Window.partitionBy("bus", "month").orderBy("at", F.col("run").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    placed = both.join(months, ["bus", "month"]).withColumn("run", F.coalesce(F.last("run", ignorenulls=True).over(order), "before")).filter(F.col("on").isNotNull())
    lasts = F.when(F.col("run.endtime").isNull(), F.to_date("at") == F.to_date("run.starttime")).otherwise(F.col("at") <= F.col("run.endtime"))
    instants = placed.filter(lasts).groupBy("bus", F.col("run.starttime").alias("starttime"), "at").agg(F.count("*").alias("n"), F.sum("on").alias("on"), F.sum("off").alias("off"))
    aboard = F.sum(F.col("on") - F.col("off")).over(Window.partitionBy("bus", "starttime").orderBy("at").rowsBetween(Window.unboundedPreceding, 0))
    totals = instants.withColumn("aboard", aboard).groupBy(F.col("bus").alias("busid"), "starttime").agg(
        F.sum("n").alias("stop_events"), F.sum("on").alias("boardings"), F.sum("off").alias("alightings"), F.max("aboard").alias("peak_load")
    )
    zero = F.lit(0).cast("long")
    none = [F.coalesce(c, zero).alias(c) for c in ("stop_events", "boardings", "alightings")]
    found = runs.join(totals, ["busid", "starttime"], "left")
    return found.select("busid", "starttime", "endtime", "route", *none, F.greatest(F.coalesce("peak_load", zero), zero).alias("peak_load"))


# ---------------------------------------------------------------- query entry points


def operator_on_time_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-time share per rostered operator."""
    return operator_punctuality(read_stored(spark, table_path(data_dir, "stored_operators"), OPERATORS), read_stored(spark, table_path(data_dir, "stored_arrivals"), ARRIVALS))


def stop_waiting_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled and actual mean wait per day, route and stop."""
    return waiting_times(read_stored(spark, table_path(data_dir, "stored_arrivals"), ARRIVALS))


def run_passenger_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Riders and peak load per vehicle run."""
    return passenger_loads(read_stored(spark, table_path(data_dir, "stored_runtimes"), RUNTIMES), read_stored(spark, table_path(data_dir, "stored_boardings"), BOARDINGS))
