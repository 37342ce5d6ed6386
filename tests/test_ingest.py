"""Each delivered workbook loads once; a changed file loads again; a rejected file stays pending."""

import datetime as dt

import pytest

from ridelake.operators.writes import read_target
from ridelake.plans.inbox import ingest_pending, load_deliveries, pending_workbooks
from ridelake.sources.inbox import read_ledger
from ridelake.tables import BLOCK_RIDERSHIP, HC_RIDERSHIP, OPERATORS
from tests.builders import at, deliveries, ledger, sheet_rows

D = dt.date


def test_ingest_loads_new_and_changed_files_once(spark, scratch):
    conn_same = "inbox/connector/HC1 01.2024.xlsx"
    conn_new = "inbox/connector/HC2 01.2024.xlsx"
    grid_bad = "inbox/monthly/Block Ridership 2024-01 G1.xlsx"
    roster_new = "inbox/roster/Operator Report 2024-01 Y1.xlsx"
    rows = sheet_rows(
        spark,
        [
            (1, conn_same, 0, "Week 1", [["Date", "Boardings"], [D(2024, 1, 2), 5]]),
            (2, conn_new, 0, "Week 1", [["Date", "Boardings"], [D(2024, 1, 2), 7]]),
            (3, conn_new, 0, "Week 1", [["Date", "Boardings"], [D(2024, 1, 2), 9]]),
            (4, grid_bad, 0, "Wk 1", [["banner"]] * 7 + [[None, None, "1/2/2024"]] + [["Orange", "Block 1", 3]] * 4 + [["f"], ["f"]]),
            (5, roster_new, 0, "1.2.24", [["Bus", "Block", "Operator"], ["CC1211(11)", "Purple 1 PM", "Ann"]]),
        ],
    )
    dels = deliveries(
        spark,
        [
            (1, conn_same, at(3, 2, 2024), "same"),
            (2, conn_new, at(3, 2, 2024), "old"),
            (3, conn_new, at(5, 2, 2024), "corrected"),
            (4, grid_bad, at(3, 2, 2024), "grid"),
            (5, roster_new, at(3, 2, 2024), "roster"),
        ],
    )
    led_path = f"{scratch}/ledger"
    ledger(spark, [(conn_same, "same", at(4, 2, 2024)), (conn_new, "old", at(4, 2, 2024))]).write.parquet(led_path)
    targets = {
        "connector": f"{scratch}/hc",
        "monthly": f"{scratch}/grid",
        "roster": f"{scratch}/ops",
        "ledger": led_path,
    }
    taken = ingest_pending(spark, dels, read_ledger(spark, led_path), rows, targets, f"{scratch}/run1")
    assert sorted(r.delivery_id for r in taken.collect()) == [3, 4, 5]
    assert [(r.route_id, r.riders) for r in read_target(spark, targets["connector"], HC_RIDERSHIP).collect()] == [(2, 9)]
    assert read_target(spark, targets["monthly"], BLOCK_RIDERSHIP).count() == 0
    assert [r.Operator for r in read_target(spark, targets["roster"], OPERATORS).collect()] == ["Ann"]
    still = pending_workbooks(dels, read_ledger(spark, led_path)).collect()
    assert [r.path for r in still] == [grid_bad]
    again = ingest_pending(spark, dels, read_ledger(spark, led_path), rows, targets, f"{scratch}/run2")
    assert [r.delivery_id for r in again.collect()] == [4]
    assert read_target(spark, targets["roster"], OPERATORS).count() == 1


@pytest.mark.parametrize("splits", [[[1, 2, 3]], [[1], [2], [3]], [[2, 3], [1]], [[3], [2], [1]]])
def test_the_first_file_wins_however_a_run_is_split(spark, scratch, splits):
    first, second = "inbox/connector/HC1 01.2024.xlsx", "inbox/connector/HC1 02.2024.xlsx"
    log = lambda *riders: [["Date", "Boardings"], *([D(2024, 1, 30 + i), n] for i, n in enumerate(riders))]
    rows = sheet_rows(spark, [(1, first, 0, "W", log(5)), (2, second, 0, "W", log(9, 4)), (3, second, 0, "W", log(9, 6))])
    arrived = {1: (1, first, at(3, 2, 2024), "a"), 2: (2, second, at(4, 2, 2024), "b"), 3: (3, second, at(5, 2, 2024), "c")}
    targets = {name: f"{scratch}/{name}" for name in ("connector", "monthly", "roster", "ledger")}
    for i, ids in enumerate(splits):
        load_deliveries(spark, deliveries(spark, [arrived[d] for d in ids]), rows, targets, f"{scratch}/s{i}", run="one")
    found = {r.date.day: r.riders for r in read_target(spark, targets["connector"], HC_RIDERSHIP).collect()}
    assert found == {30: 5, 31: 4 if splits[0] == [3] else 6}
    # A later run replaces what an earlier one stored, from whatever file.
    load_deliveries(spark, deliveries(spark, [arrived[3]]), rows, targets, f"{scratch}/later", run="two")
    assert {r.riders for r in read_target(spark, targets["connector"], HC_RIDERSHIP).collect()} == {9, 6}
