"""The streaming upsert resumes from its checkpoint and ignores a re-landed extract; the inbox stream reads tables of several files."""

import datetime as dt

from ridelake.operators.writes import read_target
from ridelake.streaming.inbox import inbox_stream_load
from ridelake.tables import OPERATORS, RUNTIME_FEED
from tests.builders import at, deliveries, ledger, sheet_rows

D = dt.date
T = dt.datetime


def _land(spark, folder, rows):
    """Lands one extract as a new file in its request day's folder."""
    df = spark.createDataFrame(rows, RUNTIME_FEED.schema)
    day = rows[0][0].isoformat()
    df.drop("request_date").coalesce(1).write.mode("append").parquet(f"{folder}/request_date={day}")


def test_the_inbox_stream_reads_a_folder_of_files(spark, scratch):
    path = "inbox/connector/HC1 01.2024.xlsx"
    arrived = [(1, path, at(3, 2, 2024), "first"), (2, path, at(4, 2, 2024), "first"), (3, path, at(5, 2, 2024), "corrected")]
    spark.createDataFrame([], OPERATORS.schema).write.parquet(f"{scratch}/stored_operators.parquet")
    ledger(spark, []).write.parquet(f"{scratch}/load_ledger.parquet")
    log = [["Date", "Boardings"], [D(2024, 1, 2), 5]]
    sheet_rows(spark, [(i, path, 0, "Week 1", log) for i in (1, 2, 3)]).write.parquet(f"{scratch}/sheet_rows.parquet")
    deliveries(spark, arrived).repartition(3, "delivery_id").write.parquet(f"{scratch}/file_deliveries.parquet")
    assert sorted(r.delivery_id for r in inbox_stream_load(spark, scratch).collect()) == [1, 3]
