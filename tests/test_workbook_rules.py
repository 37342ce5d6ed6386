"""Worked cases for the workbook loads, built from small decoded sheets."""

import datetime as dt

from pyspark.sql import functions as F

from ridelake.plans import monthly, roster
from tests.builders import at, deliveries, ledger, sheet_rows

D = dt.date


def _grid_sheet():
    banner = [["Ridership by block"]] + [[] for _ in range(6)]
    header = [[None, None, D(2022, 3, 1), D(2022, 3, 2), D(2022, 3, 3), "Total"]]
    body = [
        ["Orange", "Block 1", 10, 11, 5, 26],
        [None, "Block 2", 20.9, None, None, 20.9],
        [None, "Total", 30.9, 11, 5, 46.9],
        ["Purple", "Block 1", 0, "x", None, 0],
        ["Green", "Block 1", 7, 8, None, 15],
        [None, None, 9, None, None, 9],
        ["Banner", "Block 1-2", 3, 4, None, 7],
    ]
    footer = [["Grand Total"], ["Prepared by the desk"]]
    return banner + header + body + footer


def test_monthly_grid_rules(spark):
    path = "inbox/monthly/Block Ridership 2022-03 G1.xlsx"
    rows = sheet_rows(
        spark,
        [
            (1, path, 0, "Summary", [["anything"]]),
            (1, path, 1, "Wk 1", _grid_sheet()),
            (1, path, 2, "Sheet2", [["x"]]),
        ],
    )
    dels = deliveries(spark, [(1, path, at(1, 4), "h1")])
    led = ledger(spark, [])
    files, parts, status, cells = monthly._pipeline(dels, led, rows)
    got = {
        (r.RidershipDate.isoformat(), r.Route, r.BlockID): r.Riders
        for r in monthly.last_cell_wins(monthly.valid_cells(cells)).collect()
    }
    assert got == {
        ("2022-03-01", "Orange", 1): 10,
        ("2022-03-01", "Orange", 2): 20,
        ("2022-03-01", "Purple", 1): 0,
        ("2022-03-01", "Green", 1): 9,
        ("2022-03-01", "Banner", 12): 3,
        ("2022-03-02", "Orange", 1): 11,
        ("2022-03-02", "Green", 1): 8,
        ("2022-03-02", "Banner", 12): 4,
    }
    dropped = [(r.position, r.body_cells, r.header_date) for r in monthly.dropped_columns(parts).collect()]
    assert dropped == [(4, 2, D(2022, 3, 3))]
    assert [r.status for r in status.collect()] == ["loaded"]


def test_monthly_file_without_date_header_loads_nothing_and_unchanged_is_skipped(spark):
    good = "inbox/monthly/good.xlsx"
    bad = "inbox/monthly/bad.xlsx"
    # A date over the route labels heads no counts.
    texty = [row if i != 7 else [D(2022, 3, 1), None, "3/1/2022", "3/2/2022", "3/3/2022", "Total"] for i, row in enumerate(_grid_sheet())]
    rows = sheet_rows(spark, [(1, good, 0, "Wk 1", _grid_sheet()), (2, bad, 0, "Wk 1", _grid_sheet()), (2, bad, 1, "Wk 2", texty)])
    dels = deliveries(spark, [(1, good, at(1, 4), "g"), (2, bad, at(1, 4), "b")])
    led = ledger(spark, [(good, "g", at(2, 4))])
    _, _, status, cells = monthly._pipeline(dels, led, rows)
    assert {r.path: r.status for r in status.collect()} == {good: "unchanged", bad: "no_date_header"}
    assert cells.count() == 0


def test_roster_field_rules(spark):
    path = "inbox/roster/Operator Report 2022-03 Y1.xlsx"
    header = ["Bus", "Block", "Operator", "Nextel"]
    body = [
        ["CC1211(11)", "Purple 1 PM", "Ann"],
        ["cc1205(05)", "orange2 pm", "Bea"],
        ["Bus 987", "Banner 12", "Cy"],
        ["12345", "Green12", "Di"],
        ["CC1211 (11)", "B3", "Ed"],
        ["1201", "Relief 1", "Flo"],
        ["Spare", "Orange 1", "Gus"],
        ["1202", "Orange 1", None],
        ["1203", "Orange 1", " "],
    ]
    rows = sheet_rows(
        spark,
        [
            (1, path, 0, "Template", [header]),
            (1, path, 1, "3.1.22 ", [header] + body),
            (1, path, 2, "3.1.22 (2)", [header] + body),
        ],
    )
    dels = deliveries(spark, [(1, path, at(2, 3), "r")])
    parsed = roster.parsed_rows(rows, roster.roster_files(dels)).orderBy("row_idx").collect()
    got = [(r.Bus, r.Vehicle, r.Route, r.Block, r.Time_of_day, r.Operator) for r in parsed]
    assert got == [
        ("CC1211", "Bus 11", "PURPLE", "P1", "PM", "Ann"),
        ("CC1205", "Bus 05", "ORANGE", "O2", "AM", "Bea"),
        ("CC987", None, "BANNER", "B1", "AM", "Cy"),
        ("CC1234", None, "GREEN", "G2", "AM", "Di"),
        ("CC1211", None, None, "B3", "AM", "Ed"),
        ("CC1201", None, None, None, "AM", "Flo"),
        ("CC1203", None, "ORANGE", "O1", "AM", " "),
    ]
    assert all(r.Date == D(2022, 3, 1) for r in parsed)
    rejected = roster.rejects(roster.parsed_rows(rows, roster.roster_files(dels))).collect()
    assert [(r.row_idx, r.reason) for r in rejected] == [(6, "null_key")]
    sheets = {r.sheet_name: r.sheet_date for r in roster.sheet_selection(rows, roster.roster_files(dels)).collect()}
    assert sheets == {"Template": None, "3.1.22 ": D(2022, 3, 1), "3.1.22 (2)": None}


def test_sheet_date_forms(spark):
    from ridelake.functions.roster import sheet_date

    names = ["1.5.24 ", "01.05.2024", "1.3.24 (2)", "Template", "2.30.24", "12.31.99"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r.d for r in df.select(sheet_date(F.col("n")).alias("d")).collect()]
    assert got == [D(2024, 1, 5), D(2024, 1, 5), None, None, None, D(2099, 12, 31)]
