"""Spreadsheet steps on sheet rows: sheet selection, header promotion, cut-offs, fill-down.

Every step is a window or filter partitioned by sheet, so work spreads over
sheets and never gathers more than one sheet, which the workbook format
bounds.  Row order is the ``row_idx`` column assigned when the file was
decoded, never the order Spark happens to keep.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def skip_sheets(rows: DataFrame, prefixes: Sequence[str], name_col: str = "sheet_name") -> DataFrame:
    """Drops sheets whose name starts with one of ``prefixes``, ignoring case."""
    lowered = F.lower(F.col(name_col))
    skipped = F.lit(False)
    for p in prefixes:
        skipped = skipped | lowered.startswith(p.lower())
    return rows.filter(~skipped)


def promote_header(
    rows: DataFrame, sheet: Sequence[str], skip_top: int = 0, skip_bottom: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Trims banner and footer rows; the first row left in each sheet is its header.

    Returns ``(header, body)``: one row per sheet with its header ``cells``
    as ``header``, and the rows after the header.
    """
    by_sheet = Window.partitionBy(*sheet)
    from_end = F.row_number().over(Window.partitionBy(*sheet).orderBy(F.col("row_idx").desc()))
    trimmed = rows.withColumn("_from_end", from_end).filter(
        (F.col("row_idx") >= skip_top) & (F.col("_from_end") > skip_bottom)
    )
    trimmed = trimmed.withColumn("_header_idx", F.min("row_idx").over(by_sheet)).drop("_from_end")
    header = trimmed.filter(F.col("row_idx") == F.col("_header_idx")).select(*sheet, F.col("cells").alias("header"))
    body = trimmed.filter(F.col("row_idx") > F.col("_header_idx")).drop("_header_idx")
    return header, body


def first_blank_row(rows: DataFrame, sheet: Sequence[str], blank: Column, name: str = "cut_row_idx") -> DataFrame:
    """Adds the ``row_idx`` of the sheet's first row where ``blank`` holds (null when none)."""
    return rows.withColumn(name, F.min(F.when(blank, F.col("row_idx"))).over(Window.partitionBy(*sheet)))


def take_until_blank(rows: DataFrame, sheet: Sequence[str], blank: Column) -> DataFrame:
    """Keeps the rows before the first blank one of each sheet; that row and later ones are dropped."""
    cut = first_blank_row(rows, sheet, blank, "_cut")
    return cut.filter(F.col("_cut").isNull() | (F.col("row_idx") < F.col("_cut"))).drop("_cut")


def forward_fill(rows: DataFrame, sheet: Sequence[str], columns: dict[str, str]) -> DataFrame:
    """Carries the last non-null value of each source column down its sheet.

    ``columns`` maps output names to source columns; each is filled on its
    own, and leading blanks stay null.
    """
    down = Window.partitionBy(*sheet).orderBy("row_idx").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for out, src in columns.items():
        rows = rows.withColumn(out, F.last(src, ignorenulls=True).over(down))
    return rows


def column_value_counts(body: DataFrame, keys: Sequence[str], is_value) -> DataFrame:
    """Per sheet and zero-based cell position, how many body rows hold a value there."""
    cells = body.select(*keys, F.posexplode("cells").alias("pos", "cell"))
    return cells.filter(is_value(F.col("cell"))).groupBy(*keys, "pos").agg(F.count(F.lit(1)).alias("body_cells"))
