"""Worked cases of the fleet and ridership reports; expected values are written out by hand."""

import datetime as dt

from ridelake.plans import ridership
from tests.builders import at, deliveries, sheet_rows

D, T = dt.date, dt.datetime


def _event(day, hour, stop, on, off, bus="CC1", route="Orange", position=(39.1, -76.1)):
    from decimal import Decimal

    where = [None if p is None else Decimal(str(p)) for p in position]
    return (bus, route, stop, *where, T(2024, 3, day, hour), on, off)


def test_missing_days_count_like_others_of_their_kind(spark):
    # March 2024 has 21 weekdays, 5 Saturdays and 5 Sundays; no Sunday is counted.
    rows = [("bus", None, D(2024, 3, 1), 10), ("bus", None, D(2024, 3, 4), 20), ("bus", None, D(2024, 3, 2), 6)]
    (row,) = ridership.monthly_estimates(spark.createDataFrame(rows, "service string, route string, date date, riders long")).collect()
    assert tuple(row) == ("bus", None, D(2024, 3, 1), 3, 36, 21 * 15.0 + 5 * 6 + 5 * 12)


def test_corrections_show_changed_added_and_withdrawn_figures(spark):
    log, grid, once = "inbox/connector/HC1 03.2024.xlsx", "inbox/monthly/Block Ridership 2024-03 G1.xlsx", "inbox/connector/HC2 03.2024.xlsx"
    days = lambda *riders: [["Date", "Boardings"], *([D(2024, 3, i + 1), n] for i, n in enumerate(riders) if n is not None)]
    blocks = lambda n: [["banner"]] * 7 + [[None, None, D(2024, 3, 1)]] + [["Orange", f"Block {b}", n if b == 3 else b] for b in (1, 2, 3, 4)] + [["foot"]] * 2
    sheets = [(1, log, 0, "W", days(5, 4, 3)), (2, log, 0, "W", days(7, None, 3, 0)), (3, log, 0, "W", days(7, None, 3, 0)), (4, grid, 0, "Wk 1", blocks(3)), (5, grid, 0, "Wk 1", blocks(8)), (6, once, 0, "W", days(1))]
    arrived = [(1, log, at(1, 4, 2024), "a"), (2, log, at(2, 4, 2024), None), (3, log, at(3, 4, 2024), None), (4, grid, at(1, 4, 2024), "a"), (5, grid, at(2, 4, 2024), "b"), (6, once, at(1, 4, 2024), "a")]
    found = ridership.correction_changes(deliveries(spark, arrived), sheet_rows(spark, sheets)).collect()
    assert {tuple(r)[1:] for r in found} == {
        (D(2024, 3, 1), "1", None, 5, 7), (D(2024, 3, 2), "1", None, 4, None), (D(2024, 3, 4), "1", None, None, 0), (D(2024, 3, 1), "Orange", 3, 3, 8)
    }
