"""Spark jobs that turn a bus operator's raw inputs into clean, keyed tables.

The inputs are vendor report extracts (arrivals, vehicle runs, stop boardings)
landed once per requested day, and hand-kept workbooks (connector shuttle logs,
monthly block ridership grids, operator dispatch rosters) decoded into sheet
rows.  The jobs normalise spreadsheets, find and backfill missing days,
choose deterministically between repeated rows and upsert idempotently into
partitioned Parquet tables.
"""

__all__ = ["tables", "session"]
