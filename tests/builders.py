"""Small inputs built inside tests: decoded sheet rows, deliveries, feeds."""

from __future__ import annotations

import datetime as dt

from ridelake.sources.inbox import DELIVERIES_SCHEMA, LEDGER_SCHEMA, SHEET_ROWS_SCHEMA


def cell(v):
    """A typed cell from a Python value: text, number or date; None is a blank cell."""
    if v is None:
        return None
    if isinstance(v, str):
        return (v, None, None)
    if isinstance(v, (int, float)):
        return (None, float(v), None)
    if isinstance(v, dt.datetime):
        return (None, None, v)
    if isinstance(v, dt.date):
        return (None, None, dt.datetime.combine(v, dt.time()))
    raise TypeError(v)


def sheet_rows(spark, sheets):
    """``sheets``: list of (delivery_id, path, sheet_idx, sheet_name, [row values...])."""
    out = []
    for delivery_id, path, sheet_idx, name, rows in sheets:
        for i, values in enumerate(rows):
            out.append((delivery_id, path, sheet_idx, name, i, [cell(v) for v in values]))
    return spark.createDataFrame(out, SHEET_ROWS_SCHEMA)


def deliveries(spark, rows):
    """``rows``: (delivery_id, path, delivered_at, content_sha256)."""
    return spark.createDataFrame([(d, p, t, 1, h) for d, p, t, h in rows], DELIVERIES_SCHEMA)


def ledger(spark, rows):
    """``rows``: (path, content_sha256, loaded_at)."""
    return spark.createDataFrame([(p, h, t, 1) for p, h, t in rows], LEDGER_SCHEMA)


def at(day: int, month: int = 3, year: int = 2022, hour: int = 0, minute: int = 0) -> dt.datetime:
    return dt.datetime(year, month, day, hour, minute)
