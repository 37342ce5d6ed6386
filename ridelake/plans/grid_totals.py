"""Monthly grids on demand, and their riders beside the grids' own totals and the stop counters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.cells import is_count_cell
from ridelake.plans import monthly
from ridelake.session import run_dir, table_path
from ridelake.sources.inbox import inbox_tables
from ridelake.sources.landed import read_stored
from ridelake.tables import BLOCK_RIDERSHIP, BOARDINGS

# The grid an operator reloads after a faulty load.
RELOADED_GRID = "inbox/monthly/Block Ridership 2024-01 G1.xlsx"


def every_grid(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The block ridership of all latest grids whatever was loaded before, and the riders their ``Total`` rows claim."""
    deliveries, ledger, sheet_rows = inbox_tables(spark, data_dir)
    files = monthly.grid_files(deliveries)
    parts = monthly.grid_parts(sheet_rows, files)
    status = monthly.file_status(files, ledger.limit(0), parts.sheets)
    blocks = monthly.last_cell_wins(monthly.valid_cells(monthly.record_cells(monthly.kept_rows(parts, status))))
    loaded = status.filter(F.col("status") == monthly.STATUS_LOADED).select("delivery_id")
    totals = parts.body.filter((F.col("Block") == "Total") & ~F.col("block_filled")).join(loaded, "delivery_id", "left_semi")
    cell = F.transform("dates", lambda d: F.struct(d["day"].alias("day"), F.get(F.col("cells"), d["pos"]).alias("cell")))
    claims = totals.select("Route", F.explode(cell).alias("x")).filter(is_count_cell(F.col("x.cell")))
    riders = F.coalesce(F.col("x.cell.number"), F.expr("try_cast(x.cell.text AS double)"))
    storable = F.col("Route").isNotNull() & (F.length("Route") <= BLOCK_RIDERSHIP.lengths["Route"])
    return blocks, claims.filter(storable).select(F.col("x.day").alias("RidershipDate"), "Route", riders.alias("Riders"))


# ---------------------------------------------------------------- query entry points


def monthly_grid_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads one named grid whatever was loaded before; its rows."""
    deliveries, ledger, sheet_rows = inbox_tables(spark, data_dir)
    run = run_dir(spark, "grid-reload")
    named = deliveries.filter(F.col("path") == RELOADED_GRID)
    load = monthly.load_monthly(spark, named, ledger, sheet_rows, f"{run}/{BLOCK_RIDERSHIP.name}", f"{run}/load_ledger", f"{run}/staging", force=True)
    return load.rows


def monthly_block_ridership_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Riders per route and day over all blocks, beside what the grids' total rows claim."""
    blocks, claims = every_grid(spark, data_dir)
    keys = ["RidershipDate", "Route"]
    summed = blocks.groupBy(*keys).agg(F.count("*").alias("Blocks"), F.sum("Riders").alias("Riders"))
    claimed = claims.groupBy(*keys).agg(F.sum("Riders").alias("TotalRowRiders"))
    joined = summed.join(claimed, keys, "full_outer")
    return joined.select(*keys, F.coalesce("Blocks", F.lit(0)).cast("long").alias("Blocks"), "Riders", "TotalRowRiders")


def ridership_source_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Riders of the hand-kept grids and boardings of the stop counters, per day and route."""
    blocks, _ = every_grid(spark, data_dir)
    route = F.upper(F.trim("route")).alias("route")
    grid = blocks.groupBy(F.col("RidershipDate").alias("day"), route).agg(F.sum("Riders").alias("grid_riders"))
    counters = read_stored(spark, table_path(data_dir, "stored_boardings"), BOARDINGS).filter(F.col("route").isNotNull())
    counted = counters.groupBy(F.to_date("datetime").alias("day"), route).agg(F.sum(F.coalesce("boardings", F.lit(0))).alias("counter_boardings"))
    return grid.join(counted, ["day", "route"], "full_outer").select("day", "route", "grid_riders", "counter_boardings")
