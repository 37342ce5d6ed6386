"""Operator dispatch rosters.

A roster workbook has one sheet per service day named ``M.D.YY`` (or
``M.D.YYYY``), plus template and note sheets that are ignored.  Row 0 is the
header; the first three cells of a row are the bus, the block and the
operator.  Rows whose bus cell has no bus number or whose operator is empty
are not roster rows.  Each kept row becomes bus, vehicle, route, block, shift
half, operator and date; rows without a block are rejected, and the table's
key (bus, block, operator, date, shift half) is kept unique on append.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.cells import cell_at
from ridelake.functions.names import ROSTER_FOLDER
from ridelake.functions.roster import (
    BUS_DIGITS,
    block_code,
    bus_id,
    route_colour,
    sheet_date,
    time_of_day,
    vehicle_label,
)
from ridelake.operators.writes import append_unique, key_conflicts, replace_table, rows_beside
from ridelake.session import run_dir, table_path
from ridelake.sources.inbox import inbox_tables, latest_deliveries, rows_of
from ridelake.sources.landed import read_stored
from ridelake.tables import OPERATORS

POSITION = ["path", "sheet_idx", "row_idx"]


def roster_files(deliveries: DataFrame) -> DataFrame:
    """Latest delivery of each roster ``.xlsx`` path: ``path, delivery_id``."""
    where = F.col("path").startswith(ROSTER_FOLDER) & F.col("path").endswith(".xlsx")
    return latest_deliveries(deliveries, where).select("path", "delivery_id")


def sheet_selection(sheet_rows: DataFrame, files: DataFrame) -> DataFrame:
    """Every roster sheet with the service date its name gives (null when ignored) and its row count."""
    rows = rows_of(sheet_rows, files)
    per_sheet = rows.groupBy("path", "sheet_idx", "sheet_name").agg(F.count(F.lit(1)).alias("rows"))
    return per_sheet.select("path", "sheet_idx", "sheet_name", sheet_date(F.col("sheet_name")).alias("sheet_date"), "rows")


def parsed_rows(sheet_rows: DataFrame, files: DataFrame) -> DataFrame:
    """Kept roster rows of dated sheets, parsed into the table's fields, with their position."""
    rows = rows_of(sheet_rows, files).withColumn("Date", sheet_date(F.col("sheet_name")))
    rows = rows.filter(F.col("Date").isNotNull() & (F.col("row_idx") > 0))
    bus = cell_at("cells", 0)["text"]
    block = cell_at("cells", 1)["text"]
    operator = cell_at("cells", 2)["text"]
    kept = rows.filter(F.coalesce(bus.rlike(BUS_DIGITS), F.lit(False)) & F.coalesce(F.length(operator) > 0, F.lit(False)))
    return kept.select(
        *POSITION,
        bus_id(bus).alias("Bus"),
        vehicle_label(bus).alias("Vehicle"),
        route_colour(block).alias("Route"),
        block_code(block).alias("Block"),
        operator.alias("Operator"),
        "Date",
        time_of_day(block).alias("Time_of_day"),
    )


def reject_reason() -> F.Column:
    """'null_key' without a block, 'too_long' past a declared length, else null."""
    too_long = reduce(
        lambda a, b: a | b,
        [F.coalesce(F.length(c) > n, F.lit(False)) for c, n in OPERATORS.lengths.items()],
    )
    null_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in OPERATORS.keys])
    return F.when(null_key, F.lit("null_key")).when(too_long, F.lit("too_long"))


def checked_rows(parsed: DataFrame) -> DataFrame:
    return parsed.withColumn("reason", reject_reason())


def valid_rows(parsed: DataFrame) -> DataFrame:
    return checked_rows(parsed).filter(F.col("reason").isNull()).drop("reason")


def rejects(parsed: DataFrame) -> DataFrame:
    return checked_rows(parsed).filter(F.col("reason").isNotNull()).select(*POSITION, "reason")


def append_conflicts(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Keys repeated within the batch or already stored, with counts."""
    keys = list(OPERATORS.keys)
    return key_conflicts(batch, stored, keys).select(*keys, "batch_rows", "in_store")


def load_roster(
    spark: SparkSession,
    deliveries: DataFrame,
    sheet_rows: DataFrame,
    target_path: str,
    staging: str,
    on_conflict: str = "skip",
) -> DataFrame:
    """Appends roster rows to the table at ``target_path``; returns the rows appended.

    With ``on_conflict='skip'`` rows whose key is stored, or appears on an
    earlier position, are skipped and reported in ``staging``; with
    ``'error'`` any such key makes the append fail and write nothing.
    Rejected rows are quarantined in ``staging`` with their reason.
    """
    parsed = parsed_rows(sheet_rows, roster_files(deliveries))
    parsed.write.mode("overwrite").parquet(f"{staging}/parsed")
    staged = spark.read.parquet(f"{staging}/parsed")
    rejects(staged).write.mode("overwrite").parquet(f"{staging}/rejects")
    batch = valid_rows(staged)
    append_conflicts(batch, rows_beside(spark, target_path, batch, OPERATORS)).write.mode("overwrite").parquet(f"{staging}/conflicts")
    order = [F.col(c).asc() for c in POSITION]
    return append_unique(spark, batch, target_path, OPERATORS, order, f"{staging}/append", on_conflict)


# ---------------------------------------------------------------- query entry points


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    deliveries, _, sheet_rows = inbox_tables(spark, data_dir)
    return parsed_rows(sheet_rows, roster_files(deliveries))


def operator_roster_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster rows appended to the operator table, keys already present skipped."""
    deliveries, _, sheet_rows = inbox_tables(spark, data_dir)
    run = run_dir(spark, "roster-load")
    target = f"{run}/{OPERATORS.name}"
    replace_table(read_stored(spark, table_path(data_dir, "stored_operators"), OPERATORS), target, OPERATORS)
    return load_roster(spark, deliveries, sheet_rows, target, f"{run}/staging")


def roster_append_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys that would break the roster table's key: repeated in the batch or already stored."""
    stored = read_stored(spark, table_path(data_dir, "stored_operators"), OPERATORS)
    batch = valid_rows(_parsed(spark, data_dir))
    # A list bounded by the calendar, which reaches the scan of the stored rows.
    days = [r[0] for r in batch.select("Date").distinct().collect()]
    return append_conflicts(batch, stored.filter(F.col("Date").isin(days)))


def roster_field_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every kept roster row parsed into the table's fields, with its position."""
    return _parsed(spark, data_dir)


def roster_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept roster rows that cannot be stored, with the reason."""
    return rejects(_parsed(spark, data_dir))


def roster_sheet_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every roster sheet with the service date its name gives, or null when ignored."""
    deliveries, _, sheet_rows = inbox_tables(spark, data_dir)
    return sheet_selection(sheet_rows, roster_files(deliveries))
