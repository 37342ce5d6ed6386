"""Monthly block ridership grids.

Each weekly sheet of a grid workbook has seven banner rows, a header row
(two blank cells, one date cell per day, then ``Total``), a body with a route
label on each route's first row, block labels and daily counts, a ``Total``
row per route, and two footer rows.  The load trims banner and footer, drops
columns with fewer than four body values, carries route and block labels
down, rejects a whole file when one of its sheets has no date header, and
turns every count under a date header into a record keyed by date, route
and block; when records share a key the last cell in file, sheet, row and
column order wins.  Files already loaded with the same content are skipped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.cells import block_number, is_blank, is_count_cell, label_text, whole_number
from ridelake.functions.names import MONTHLY_FOLDER
from ridelake.operators.merge import first_per_key
from ridelake.operators.sheets import column_value_counts, forward_fill, promote_header, skip_sheets
from ridelake.operators.writes import upsert
from ridelake.session import run_dir, shared_dir
from ridelake.sources.inbox import inbox_tables, latest_deliveries, rows_of, unchanged_since_load
from ridelake.tables import BLOCK_RIDERSHIP

SHEET = ["delivery_id", "sheet_idx"]
# Sheets whose lower-cased name starts with one of these hold no grid.
SKIPPED_SHEET_PREFIXES = ("summary", "sheet")
BANNER_ROWS = 7
FOOTER_ROWS = 2
MIN_COLUMN_VALUES = 4

STATUS_UNCHANGED = "unchanged"
STATUS_NO_DATE_HEADER = "no_date_header"
STATUS_LOADED = "loaded"


def grid_files(deliveries: DataFrame) -> DataFrame:
    """Latest delivery of each monthly ``.xlsx`` path: ``path, delivery_id, content_sha256``."""
    where = F.col("path").startswith(MONTHLY_FOLDER) & F.col("path").endswith(".xlsx")
    return latest_deliveries(deliveries, where).select("path", "delivery_id", "content_sha256")


@dataclass
class GridParts:
    """A grid's pieces: one row per sheet, and the body rows with their labels bound."""

    sheets: DataFrame  # path, delivery_id, sheet_idx, sheet_name, header, kept, has_date_header
    body: DataFrame  # path, delivery_id, sheet_idx, row_idx, cells, route/block cells and labels
    positions: DataFrame  # path, delivery_id, sheet_idx, pos, body_cells


def grid_parts(sheet_rows: DataFrame, files: DataFrame) -> GridParts:
    """Trims banner and footer, finds the header, counts body values per column and binds labels.

    Every step is a window or aggregate partitioned by sheet, and a sheet is
    bounded by the workbook format, so no step gathers more than one sheet.
    """
    rows = skip_sheets(rows_of(sheet_rows, files), SKIPPED_SHEET_PREFIXES)
    # Header, body, column counts, sheet names and labels all branch from these
    # rows; a reliable checkpoint (in the session's checkpoint folder) reads
    # and joins them once.
    shared_dir(rows.sparkSession)
    rows = rows.checkpoint(eager=True)
    header, body = promote_header(rows, SHEET, skip_top=BANNER_ROWS, skip_bottom=FOOTER_ROWS)
    positions = column_value_counts(body, ["path", *SHEET], lambda c: ~is_blank(c))
    kept = positions.filter(F.col("body_cells") >= MIN_COLUMN_VALUES).groupBy(*SHEET).agg(
        F.sort_array(F.collect_list("pos")).alias("kept")
    )
    names = rows.select("path", *SHEET, "sheet_name").dropDuplicates(["delivery_id", "sheet_idx"])
    sheets = names.join(header, SHEET, "left").join(kept, SHEET, "left")
    sheets = sheets.withColumn("kept", F.coalesce(F.col("kept"), F.array().cast("array<int>")))

    def header_day(p: Column) -> Column:
        return F.to_date(F.get(F.col("header"), p)["ts"])

    sheets = sheets.withColumn(
        "dates",
        F.filter(
            F.transform(F.filter("kept", lambda p, i: i >= 2), lambda p: F.struct(p.alias("pos"), header_day(p).alias("day"))),
            lambda x: x["day"].isNotNull(),
        ),
    )
    # The first two kept positions become the labels, so a date over them heads no counts.
    sheets = sheets.withColumn("has_date_header", F.size("dates") > 0)

    bound = body.join(sheets.select(*SHEET, "kept", "dates"), SHEET, "inner")
    route_cell = F.get(F.col("cells"), F.get(F.col("kept"), 0))
    block_cell = F.get(F.col("cells"), F.get(F.col("kept"), 1))
    bound = bound.withColumn("_route", F.when(~is_blank(route_cell), label_text(route_cell)))
    bound = bound.withColumn("_block", F.when(~is_blank(block_cell), label_text(block_cell)))
    bound = forward_fill(bound, SHEET, {"Route": "_route", "Block": "_block"})
    bound = bound.withColumn("route_filled", F.col("_route").isNull()).withColumn(
        "block_filled", F.col("_block").isNull()
    )
    return GridParts(sheets=sheets, body=bound.drop("_route", "_block"), positions=positions)


def without_date_header(sheets: DataFrame) -> DataFrame:
    """Files (``delivery_id``) of which some sheet heads no count with a date."""
    return sheets.filter(~F.col("has_date_header")).select("delivery_id").distinct()


def file_status(files: DataFrame, ledger: DataFrame, sheets: DataFrame) -> DataFrame:
    """Per file: ``unchanged`` since its last load, ``no_date_header`` (some sheet lacks one), or ``loaded``."""
    lacking = without_date_header(sheets).withColumn("_lacking", F.lit(True))
    status = unchanged_since_load(files, ledger).join(lacking, "delivery_id", "left")
    value = (
        F.when(F.col("unchanged"), F.lit(STATUS_UNCHANGED))
        .when(F.coalesce(F.col("_lacking"), F.lit(False)), F.lit(STATUS_NO_DATE_HEADER))
        .otherwise(F.lit(STATUS_LOADED))
    )
    return status.select("path", "delivery_id", "content_sha256", value.alias("status"))


def kept_rows(parts: GridParts, status: DataFrame) -> DataFrame:
    """Body rows of files to load, without rows whose block is blank or ``Total`` after fill-down."""
    loading = status.filter(F.col("status") == STATUS_LOADED).select("delivery_id")
    return labelled_rows(parts).join(loading, "delivery_id", "left_semi")


def labelled_rows(parts: GridParts) -> DataFrame:
    """Body rows without those whose block is blank or ``Total`` after fill-down."""
    return parts.body.filter(F.col("Block").isNotNull() & (F.col("Block") != "Total"))


def _dated_cell(d: Column) -> Column:
    return F.struct(d["pos"].alias("pos"), d["day"].alias("day"), F.get(F.col("cells"), d["pos"]).alias("cell"))


def record_cells(rows: DataFrame) -> DataFrame:
    """Every count under a date header as a record, with its position and ``reason`` (null when valid)."""
    picked = rows.select(
        "path",
        *SHEET,
        "row_idx",
        "Route",
        "Block",
        F.explode(F.transform("dates", _dated_cell)).alias("x"),
    )
    picked = picked.filter(is_count_cell(F.col("x.cell")))
    block_id = block_number(F.col("Block"))
    reason = (
        F.when(block_id.isNull(), F.lit("no_block_digits"))
        .when(F.col("Route").isNull(), F.lit("null_key"))
        .when(F.length("Route") > BLOCK_RIDERSHIP.lengths["Route"], F.lit("too_long"))
    )
    return picked.select(
        "path",
        *SHEET,
        "row_idx",
        F.col("x.pos").cast("int").alias("position"),
        F.col("x.day").alias("RidershipDate"),
        "Route",
        "Block",
        block_id.alias("BlockID"),
        whole_number(F.col("x.cell")).alias("Riders"),
        reason.alias("reason"),
    )


def last_cell_wins(cells: DataFrame) -> DataFrame:
    """One record per key: the last by path, sheet, row and column."""
    order = [F.col(c).desc() for c in ("path", "sheet_idx", "row_idx", "position")]
    return first_per_key(cells, BLOCK_RIDERSHIP.keys, order).select(*BLOCK_RIDERSHIP.columns)


@dataclass
class GridLoad:
    rows: DataFrame
    status: DataFrame
    dropped_columns: DataFrame
    rejected_cells: DataFrame


def _pipeline(deliveries: DataFrame, ledger: DataFrame, sheet_rows: DataFrame):
    files = grid_files(deliveries)
    parts = grid_parts(sheet_rows, changed_files(files, ledger))
    status = file_status(files, ledger, parts.sheets)
    cells = record_cells(kept_rows(parts, status))
    return files, parts, status, cells


def changed_files(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Grid files to parse: those whose content differs from their last recorded load."""
    return unchanged_since_load(files, ledger).filter(~F.col("unchanged")).drop("unchanged")


def valid_cells(cells: DataFrame) -> DataFrame:
    return cells.filter(F.col("reason").isNull())


def load_monthly(
    spark: SparkSession,
    deliveries: DataFrame,
    ledger: DataFrame,
    sheet_rows: DataFrame,
    target_path: str,
    ledger_path: str,
    staging: str,
    force: bool = False,
) -> GridLoad:
    """Upserts new or changed grids into the block ridership table and records them in the ledger.

    Inputs stay in place.  An unchanged resend loads nothing unless ``force``
    asks for every grid in ``deliveries``; a file lacking
    date headers loads nothing and stays pending.  One ledger entry (path,
    content hash, time, rows) is appended per file loaded, after the upsert
    succeeded.
    """
    _, parts, status, cells = _pipeline(deliveries, ledger.limit(0) if force else ledger, sheet_rows)
    status.write.mode("overwrite").parquet(f"{staging}/status")
    cells.write.mode("overwrite").parquet(f"{staging}/cells")
    staged_cells = spark.read.parquet(f"{staging}/cells")
    valid = valid_cells(staged_cells)
    rows = last_cell_wins(valid)
    upsert(spark, rows, target_path, BLOCK_RIDERSHIP)
    staged_status = spark.read.parquet(f"{staging}/status")
    per_file = valid.groupBy("delivery_id").agg(F.count(F.lit(1)).alias("rows_loaded"))
    entries = (
        staged_status.filter(F.col("status") == STATUS_LOADED)
        .join(per_file, "delivery_id", "left")
        .select(
            "path",
            "content_sha256",
            F.localtimestamp().alias("loaded_at"),
            F.coalesce(F.col("rows_loaded"), F.lit(0)).cast("bigint").alias("rows_loaded"),
        )
    )
    entries.write.mode("append").parquet(ledger_path)
    dropped = dropped_columns(parts)
    return GridLoad(rows, staged_status, dropped, staged_cells.filter(F.col("reason").isNotNull()))


def dropped_columns(parts: GridParts) -> DataFrame:
    """Columns with at least one but fewer than four body values, with their header date."""
    sparse = parts.positions.filter(F.col("body_cells") < MIN_COLUMN_VALUES)
    headers = parts.sheets.select(*SHEET, "header")
    joined = sparse.join(headers, SHEET, "left")
    return joined.select(
        "path",
        "sheet_idx",
        F.col("pos").cast("int").alias("position"),
        "body_cells",
        F.to_date(F.get(F.col("header"), F.col("pos"))["ts"]).alias("header_date"),
    )


# ---------------------------------------------------------------- query entry points


def monthly_block_ridership_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Riders per date, route and block from new or changed grids; upserted into the block table."""
    deliveries, ledger, sheet_rows = inbox_tables(spark, data_dir)
    run = run_dir(spark, "monthly-load")
    load = load_monthly(
        spark,
        deliveries,
        ledger,
        sheet_rows,
        f"{run}/{BLOCK_RIDERSHIP.name}",
        f"{run}/load_ledger",
        f"{run}/staging",
    )
    return load.rows


def monthly_grid_file_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each monthly grid file's outcome: unchanged, rejected for lacking date headers, or loaded."""
    deliveries, ledger, sheet_rows = inbox_tables(spark, data_dir)
    _, _, status, _ = _pipeline(deliveries, ledger, sheet_rows)
    return status.select("path", "delivery_id", "status")


def grid_dropped_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid columns dropped for having fewer than four values, in every latest grid file."""
    deliveries, _, sheet_rows = inbox_tables(spark, data_dir)
    return dropped_columns(grid_parts(sheet_rows, grid_files(deliveries)))


def grid_ridership_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every grid cell the load turns into a record, with its position, before keys collapse."""
    deliveries, ledger, sheet_rows = inbox_tables(spark, data_dir)
    _, _, _, cells = _pipeline(deliveries, ledger, sheet_rows)
    return valid_cells(cells).select(
        "path", "sheet_idx", "row_idx", "position", "RidershipDate", "Route", "BlockID", "Riders"
    )


def grid_filled_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept grid rows whose route or block label was carried down from a row above."""
    deliveries, ledger, sheet_rows = inbox_tables(spark, data_dir)
    files = grid_files(deliveries)
    parts = grid_parts(sheet_rows, changed_files(files, ledger))
    status = file_status(files, ledger, parts.sheets)
    rows = kept_rows(parts, status)
    return rows.filter(F.col("route_filled") | F.col("block_filled")).select(
        "path", "sheet_idx", "row_idx", "Route", "Block", "block_filled", "route_filled"
    )


def grid_block_label_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Block numbers that different block labels of one grid file produce."""
    deliveries, ledger, sheet_rows = inbox_tables(spark, data_dir)
    _, _, _, cells = _pipeline(deliveries, ledger, sheet_rows)
    # The distinct labels of one block number are a handful; the set is
    # built map-side before the shuffle.
    per_block = valid_cells(cells).groupBy("path", "Route", "BlockID").agg(
        F.sort_array(F.collect_set("Block")).alias("labels"),
        F.count(F.lit(1)).alias("cells"),
    )
    return per_block.filter(F.size("labels") >= 2).select("path", "Route", "BlockID", "labels", "cells")
