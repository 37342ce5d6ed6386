"""Cell and feed-row rules on rows built here, odd forms included."""

import datetime as dt

from pyspark.sql import functions as F

from ridelake.functions.cells import block_number, lenient_count, lenient_date, whole_number
from ridelake.operators.conform import conform_feed
from ridelake.sources.inbox import CELL
from ridelake.tables import ARRIVAL_FEED

D = dt.date


def _cells(spark, values):
    rows = []
    for v in values:
        if v is None:
            rows.append((None,))
        elif isinstance(v, str):
            rows.append(((v, None, None),))
        elif isinstance(v, float):
            rows.append(((None, v, None),))
        else:
            rows.append(((None, None, v),))
    return spark.createDataFrame(rows, f"c {CELL.simpleString()}")


def test_connector_dates(spark):
    values = [
        "2024-03-02",
        " 2024-03-02 ",
        "2024-03-02 10:11:12",
        "3/2/2024",
        "3/2/24",
        "March 2, 2024",
        "3/2",
        "2024-3-2",
        "Total",
        "2/30/2024",
        45000.0,
        dt.datetime(2024, 3, 2, 7, 30),
    ]
    got = [r.d for r in _cells(spark, values).select(lenient_date(F.col("c")).alias("d")).collect()]
    want = [D(2024, 3, 2)] * 6 + [None, None, None, None, None, D(2024, 3, 2)]
    assert got == want


def test_connector_counts(spark):
    values = [12.0, 55.9, -3.7, "17", " 18 ", "+4", "-2", "12.5", "n/a", "", None, dt.datetime(2024, 1, 1)]
    got = [r.n for r in _cells(spark, values).select(lenient_count(F.col("c")).alias("n")).collect()]
    assert got == [12, 55, -3, 17, 18, 4, -2, 0, 0, 0, 0, 0]


def test_grid_counts_and_block_numbers(spark):
    values = [20.9, "43", " 43", "x", None, 0.0]
    got = [r.n for r in _cells(spark, values).select(whole_number(F.col("c")).alias("n")).collect()]
    assert got == [20, 43, None, None, None, 0]
    labels = spark.createDataFrame([("Block 1203",), ("Blk 120-3",), ("Block 1-2",), ("Total",)], "b string")
    assert [r.n for r in labels.select(block_number(F.col("b")).alias("n")).collect()] == [1203, 1203, 12, None]


def test_arrival_rows_get_the_first_failed_check(spark):
    base = dict(
        request_date=D(2024, 3, 1),
        date=D(2024, 3, 1),
        route="Orange",
        stop="Main St",
        blockid="O_1",
        scheduledarrivaltime="08:00:00",
        actualarrivaltime="08:01:00",
        scheduleddeparturetime="08:02:00",
        actualdeparturetime="08:03:00",
        vehicle="CC1211",
        ontimestatus="On Time",
    )
    variants = [
        {},
        {"actualarrivaltime": "NaT", "actualdeparturetime": "", "vehicle": "nan"},
        {"blockid": None},
        {"scheduleddeparturetime": "25:00:00"},
        {"actualarrivaltime": "8:01"},
        {"ontimestatus": "Not Available"},
        {"blockid": None, "ontimestatus": "Not Available"},
        {"route": "R" * 51, "actualarrivaltime": "99:99:99"},
    ]
    rows = []
    for i, change in enumerate(variants):
        row = dict(base, **change)
        rows.append(tuple(row.get(f, i) for f in ARRIVAL_FEED.schema.fieldNames()))
    df = spark.createDataFrame(rows, ARRIVAL_FEED.schema)
    out = conform_feed(df, ARRIVAL_FEED).orderBy("load_seq").collect()
    assert [r.reason for r in out] == [None, None, "null_key", "bad_time", "bad_time", "too_long", "null_key", "bad_time"]
    assert (out[1].actual_arrival_time, out[1].actual_departure_time, out[1].vehicle) == (None, None, None)
    assert out[0].block_id == "O_1" and out[0].on_time_status == "On Time"
