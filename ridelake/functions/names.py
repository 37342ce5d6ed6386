"""File names and paths in the inbox."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A connector log name: HC<route> <month>.<year>.xlsx, matched against the whole base name.
CONNECTOR_FILE = r"^HC([0-9]+) [0-9]{1,2}\.[0-9]{4}\.xlsx$"

CONNECTOR_FOLDER = "inbox/connector/"
MONTHLY_FOLDER = "inbox/monthly/"
ROSTER_FOLDER = "inbox/roster/"


def base_name(path: Column) -> Column:
    """The part of a path after its last '/'."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def is_lock_file(path: Column) -> Column:
    """Excel's owner files, '~$' plus the name of an open workbook."""
    return base_name(path).startswith("~$")


def is_workbook(path: Column) -> Column:
    """A delivered workbook: ends '.xlsx' and is not a lock file."""
    return path.endswith(".xlsx") & ~is_lock_file(path)


def route_from_filename(path: Column) -> Column:
    """Route number from a connector log name; null for any other name."""
    name = base_name(path)
    return F.when(name.rlike(CONNECTOR_FILE), F.regexp_extract(name, CONNECTOR_FILE, 1).try_cast("int"))
