"""Field rules for operator dispatch rosters: bus, vehicle, route, block, shift half, date."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Three or four consecutive digits: the bus number in a bus cell.
BUS_DIGITS = r"[0-9]{3,4}"
# A fleet number followed by the two-digit vehicle number, as in CC1211(11).
VEHICLE = r"CC[0-9]{4}\(([0-9]{2})\)"
# The four route names, as they appear upper-cased in a block cell.
ROUTE_NAME = r"ORANGE|PURPLE|BANNER|GREEN"
# Route initial, then the first digit after an optional space: 'Purple 1 PM' gives P and 1.
BLOCK = r"^([POBG])\w* ?([0-9])"
# A sheet named month.day.year with a two- or four-digit year.
DATED_SHEET = r"^([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{2}|[0-9]{4})$"


def _null_if_empty(c: Column) -> Column:
    return F.when(c != "", c)


def bus_id(text: Column) -> Column:
    """'CC' plus the first three or four consecutive digits of the bus cell."""
    return F.concat(F.lit("CC"), _null_if_empty(F.regexp_extract(text, BUS_DIGITS, 0)))


def vehicle_label(text: Column) -> Column:
    """'CC1211(11)' gives 'Bus 11', ignoring case; otherwise null."""
    return F.concat(F.lit("Bus "), _null_if_empty(F.regexp_extract(F.upper(text), VEHICLE, 1)))


def route_colour(text: Column) -> Column:
    """The leftmost route name in the upper-cased block cell; otherwise null."""
    return _null_if_empty(F.regexp_extract(F.upper(text), ROUTE_NAME, 0))


def block_code(text: Column) -> Column:
    """Route initial plus one digit: 'Purple 1 PM' gives 'P1', 'Green12' gives 'G2'; otherwise null."""
    upper = F.upper(text)
    return F.when(
        upper.rlike(BLOCK),
        F.concat(F.regexp_extract(upper, BLOCK, 1), F.regexp_extract(upper, BLOCK, 2)),
    )


def time_of_day(text: Column) -> Column:
    """'PM' when the raw block cell contains upper-case 'PM', otherwise 'AM' (null included)."""
    return F.when(F.coalesce(text.contains("PM"), F.lit(False)), F.lit("PM")).otherwise(F.lit("AM"))


def sheet_date(name: Column) -> Column:
    """Service date from a trimmed sheet name 'M.D.YY' or 'M.D.YYYY'; two-digit years are 20YY.

    Names that do not fully match, or that are not a real date, give null.
    """
    trimmed = F.trim(name)
    month = F.regexp_extract(trimmed, DATED_SHEET, 1)
    day = F.regexp_extract(trimmed, DATED_SHEET, 2)
    year = F.regexp_extract(trimmed, DATED_SHEET, 3)
    full_year = F.when(F.length(year) == 2, F.concat(F.lit("20"), year)).otherwise(year)
    text = F.concat_ws("-", full_year, month, day)
    return F.when(trimmed.rlike(DATED_SHEET), F.try_to_date(text, "yyyy-M-d"))
