"""Monthly riders of both services with missing days estimated, and what corrected workbooks change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.operators.merge import first_per_key
from ridelake.plans import connector, monthly
from ridelake.plans.fleet import route_name
from ridelake.session import table_path
from ridelake.sources.inbox import inbox_tables
from ridelake.sources.landed import read_stored
from ridelake.tables import BOARDINGS


def monthly_estimates(daily: DataFrame) -> DataFrame:
    """Counted and estimated riders per service, route and month of ``service, route, date, riders``.

    A day without a figure counts as the mean of the month's counted days of its
    kind (weekday, Saturday, Sunday), or of all its counted days where that kind has none.
    """
    kind = lambda day: F.greatest(F.weekday(day), F.lit(4))
    group = ["service", "route", "month"]
    counted = daily.groupBy(*group[:2], F.trunc("date", "month").alias("month"), kind("date").alias("kind")).agg(F.count("*").alias("n"), F.sum("riders").alias("riders"))
    months = counted.select("month").distinct()  # bounded by the calendar
    days = months.select("month", F.explode(F.sequence("month", F.last_day("month"))).alias("day")).groupBy("month", kind("day").alias("kind")).agg(F.count("*").alias("days"))
    sums = counted.groupBy(*group).agg(F.sum("n").alias("counted_days"), F.sum("riders").alias("counted_riders"))
    every = sums.join(F.broadcast(days), "month").withColumnRenamed("route", "_route")
    same = (every["_route"].eqNullSafe(counted["route"])) & (every["service"] == counted["service"]) & (every["month"] == counted["month"]) & (every["kind"] == counted["kind"])
    found = every.join(counted.select("*"), same, "left").select(
        every["service"], F.col("_route").alias("route"), every["month"], "counted_days", "counted_riders", "days", "n", "riders"
    )
    missing = F.col("days") - F.coalesce("n", F.lit(0))
    mean = F.coalesce(F.col("riders") / F.col("n"), F.col("counted_riders") / F.col("counted_days"))
    totals = found.groupBy(*group, "counted_days", "counted_riders").agg(F.sum(missing * mean).alias("_added"))
    return totals.select(*group, "counted_days", "counted_riders", (F.col("counted_riders") + F.col("_added")).alias("estimated_riders"))


# ---------------------------------------------------------------- corrections


def corrected_deliveries(deliveries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Of each path with a changed content: its latest delivery, and the last one before with another content."""
    latest = Window.partitionBy("path").orderBy("delivered_at", "delivery_id").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    told = deliveries.withColumn("_last", F.last(F.struct("delivery_id", "content_sha256")).over(latest))
    other = told.filter(~F.col("content_sha256").eqNullSafe(F.col("_last.content_sha256")))
    before = first_per_key(other, ["path"], [F.col("delivered_at").desc(), F.col("delivery_id").desc()])
    after = deliveries.join(before.select(F.col("_last.delivery_id").alias("delivery_id")), "delivery_id", "left_semi")
    return before.drop("_last"), after


def workbook_figures(deliveries: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """``path, date, route, block, riders`` of connector logs and monthly grids, each taken as the only file there is."""
    logs = connector.read_rows(connector.bound_rows(sheet_rows, connector.connector_files(deliveries)))
    totals = connector.daily_totals_per_file(logs).select("path", "date", F.col("route_id").cast("string").alias("route"), F.lit(None).cast("int").alias("block"), "riders")
    files = monthly.grid_files(deliveries)
    parts = monthly.grid_parts(sheet_rows, files)
    lacking = monthly.without_date_header(parts.sheets)
    cells = monthly.valid_cells(monthly.record_cells(monthly.labelled_rows(parts).join(lacking, "delivery_id", "left_anti")))
    order = [F.col(c).desc() for c in ("sheet_idx", "row_idx", "position")]
    blocks = first_per_key(cells, ["path", "RidershipDate", "Route", "BlockID"], order)
    return totals.union(blocks.select("path", "RidershipDate", "Route", "BlockID", "Riders"))


def correction_changes(deliveries: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Figures that the latest delivery of a workbook changes, adds or no longer has."""
    before, after = (workbook_figures(d, sheet_rows) for d in corrected_deliveries(deliveries))
    key = ["path", "date", "route", "block"]
    both = before.select(*key, F.col("riders").alias("riders_before")).unionByName(after.select(*key, F.col("riders").alias("riders_after")), allowMissingColumns=True)
    found = both.groupBy(*key).agg(F.max("riders_before").alias("riders_before"), F.max("riders_after").alias("riders_after"))
    return found.filter(~F.col("riders_before").eqNullSafe(F.col("riders_after")))


# ---------------------------------------------------------------- query entry points


def monthly_ridership_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly riders per route of the connector and the circulator, missing days estimated."""
    deliveries, _, sheet_rows = inbox_tables(spark, data_dir)
    logs = connector.read_rows(connector.bound_rows(sheet_rows, connector.connector_files(deliveries)))
    shuttles = connector.ridership(connector.daily_totals_per_file(logs))
    events = read_stored(spark, table_path(data_dir, "stored_boardings"), BOARDINGS)
    buses = events.groupBy(route_name().alias("route"), F.to_date("datetime").alias("date")).agg(F.sum(F.coalesce("boardings", F.lit(0))).alias("riders"))
    daily = shuttles.select(F.lit("connector").alias("service"), F.col("route_id").cast("string").alias("route"), "date", F.col("riders").cast("long").alias("riders"))
    return monthly_estimates(daily.unionByName(buses.withColumn("service", F.lit("circulator"))))


def workbook_correction_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What corrected workbooks changed, added or withdrew."""
    deliveries, _, sheet_rows = inbox_tables(spark, data_dir)
    return correction_changes(deliveries, sheet_rows)
