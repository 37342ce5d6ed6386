"""Typed spreadsheet cells.

A decoded row is ``cells: array<struct<text string, number double, ts timestamp>>``
with at most one field set per cell; a blank cell is null, and a row shorter
than a position has no cell there.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text forms of a date accepted in connector logs, tried in this order.
CONNECTOR_DATE_FORMATS = ("yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss", "M/d/yyyy", "M/d/yy", "MMMM d, yyyy")

# An optionally signed whole number written as text.
INTEGER_TEXT = r"^[+-]?[0-9]+$"

# Text made of digits only.
DIGITS_ONLY = r"^[0-9]+$"


def cell_at(cells: Column | str, pos: Column | int) -> Column:
    """The cell at zero-based ``pos``; null when the row is shorter or ``pos`` is null."""
    cells = F.col(cells) if isinstance(cells, str) else cells
    pos = F.lit(pos) if isinstance(pos, int) else pos
    return F.when(pos.isNotNull() & (pos >= 0), F.get(cells, pos))


def is_blank(cell: Column) -> Column:
    """True for a missing cell or one with no field set."""
    return cell.isNull() | (cell["text"].isNull() & cell["number"].isNull() & cell["ts"].isNull())


def header_position(cells: Column | str, name: str) -> Column:
    """Zero-based position of the first header cell whose text equals ``name``; null if none."""
    cells = F.col(cells) if isinstance(cells, str) else cells
    texts = F.transform(cells, lambda c: c["text"])
    pos = F.array_position(texts, F.lit(name))
    return F.when(pos > 0, (pos - 1).cast("int"))


def label_text(cell: Column) -> Column:
    """A label cell as text: its text, or a whole number without a decimal point."""
    number = cell["number"]
    as_number = F.when(number == F.floor(number), F.format_number(number, 0)).otherwise(number.cast("string"))
    return F.coalesce(cell["text"], F.regexp_replace(as_number, ",", ""), cell["ts"].cast("string"))


def lenient_date(cell: Column, formats: tuple[str, ...] = CONNECTOR_DATE_FORMATS) -> Column:
    """A date from a date cell, or from trimmed text that fully matches one of ``formats``."""
    text = F.trim(cell["text"])
    parsed = [F.try_to_date(text, f) for f in formats]
    return F.coalesce(F.to_date(cell["ts"]), *parsed)


def lenient_count(cell: Column) -> Column:
    """A count: numbers truncate toward zero, trimmed integer text parses, anything else is 0."""
    number = cell["number"]
    from_number = F.when(~F.isnan(number), number.try_cast("long"))
    text = F.trim(cell["text"])
    from_text = F.when(text.rlike(INTEGER_TEXT), text.try_cast("long"))
    return F.coalesce(from_number, from_text, F.lit(0)).try_cast("int")


def whole_number(cell: Column) -> Column:
    """A grid count: a number truncated toward zero, or digits-only text; otherwise null."""
    number = cell["number"]
    from_number = F.when(~F.isnan(number), number.try_cast("int"))
    text = cell["text"]
    from_text = F.when(text.rlike(DIGITS_ONLY), text.try_cast("int"))
    return F.coalesce(from_number, from_text)


def is_count_cell(cell: Column) -> Column:
    """A cell that a grid turns into riders: a number, or digits-only text."""
    return (cell["number"].isNotNull() & ~F.isnan(cell["number"])) | F.coalesce(
        cell["text"].rlike(DIGITS_ONLY), F.lit(False)
    )


def block_number(label: Column) -> Column:
    """All digits of a block label joined into one integer: 'Block 120-3' gives 1203."""
    return F.regexp_replace(label, "[^0-9]", "").try_cast("int")
