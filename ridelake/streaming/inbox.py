"""Watch the inbox as a stream and load each delivered workbook once.

Deliveries are read as a file stream.  Each micro-batch compares every delivery
with the one before it of the same path: in the batch, else in the decisions of
earlier batches, else in the ledger as it stood at the start.  An unchanged
resend is dropped, a corrected file loads again.  The passing deliveries run
through the load their folder names and are recorded in the ledger.  Decisions
are stored per batch, so a restarted stream decides a replayed batch as before;
the loads are upserts or key-checked appends, so it has no double effect either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.functions.names import is_workbook
from ridelake.operators.writes import path_exists
from ridelake.plans.inbox import load_deliveries, load_targets, not_recorded
from ridelake.session import run_dir, table_path
from ridelake.sources.inbox import DELIVERIES_SCHEMA, inbox_tables, latest_loads, read_ledger

DECISION_SCHEMA = "path string, delivery_id bigint, content_sha256 string, delivered_at timestamp_ntz"


def loading_deliveries(batch: DataFrame, decided: DataFrame, ledger: DataFrame) -> DataFrame:
    """Workbooks of ``batch`` whose content differs from the last load of their path.

    ``decided`` holds what earlier batches let through.  The last load always
    has the content of the delivery just before, loaded or not, so a look at
    that one is enough.
    """
    at = F.struct("delivered_at", "delivery_id")
    earlier = decided.groupBy("path").agg(F.max_by("content_sha256", at).alias("_earlier"), F.lit(True).alias("_seen"))
    before = latest_loads(ledger).join(earlier, "path", "full_outer")
    before = before.select("path", F.when(F.col("_seen"), F.col("_earlier")).otherwise(F.col("loaded_sha256")).alias("_before"))
    order = Window.partitionBy("path").orderBy("delivered_at", "delivery_id")
    rows = batch.filter(is_workbook(F.col("path"))).join(before, "path", "left")
    last = F.when(F.row_number().over(order) == 1, F.col("_before")).otherwise(F.lag("content_sha256").over(order))
    rows = rows.withColumn("_last", last)
    changed = F.col("_last").isNull() | ~F.col("content_sha256").eqNullSafe(F.col("_last"))
    return rows.filter(changed).select("path", "delivery_id", "content_sha256", "delivered_at")


def load_batch(spark: SparkSession, ledger: DataFrame, sheet_rows: DataFrame, targets: dict[str, str], work: str):
    """The micro-batch function: decide, record the decisions, run the folder loads, extend the ledger."""

    def run(batch: DataFrame, batch_id: int) -> None:
        arrived, decisions = f"{work}/arrived/{batch_id}", f"{work}/loads"
        batch.write.mode("overwrite").parquet(arrived)
        # The rest runs in the outer session, which keeps adaptive execution on.
        deliveries = spark.read.schema(DELIVERIES_SCHEMA).parquet(arrived)
        decided = spark.createDataFrame([], DECISION_SCHEMA)
        if path_exists(spark, decisions):
            known = spark.read.schema(f"{DECISION_SCHEMA}, batch bigint").parquet(decisions)
            decided = known.filter(F.col("batch") < batch_id).drop("batch")
        loading_deliveries(deliveries, decided, ledger).write.mode("overwrite").parquet(f"{decisions}/batch={batch_id}")
        loading = spark.read.schema(DECISION_SCHEMA).parquet(f"{decisions}/batch={batch_id}")
        if loading.isEmpty():
            return
        deliveries = loading.select(
            "delivery_id", "path", "delivered_at", F.lit(None).cast("bigint").alias("size_bytes"), "content_sha256"
        )
        if path_exists(spark, targets["ledger"]):
            deliveries = not_recorded(deliveries, read_ledger(spark, targets["ledger"]))
        load_deliveries(spark, deliveries, sheet_rows, targets, f"{work}/batches/{batch_id}", run=work)

    return run


def run_inbox_stream(
    spark: SparkSession,
    inbox_dir: str,
    ledger: DataFrame,
    sheet_rows: DataFrame,
    targets: dict[str, str],
    work: str,
    file_glob: str | None = None,
):
    """Processes the deliveries that have arrived and stops; rerun with the same ``work`` to resume.

    ``targets`` names the tables: ``connector``, ``monthly``, ``roster`` and
    ``ledger`` (appended with one entry per loaded delivery).  ``ledger`` itself
    has the loads made before the stream first started.
    """
    reader = spark.readStream.schema(DELIVERIES_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    query = (
        reader.parquet(inbox_dir)
        .writeStream.foreachBatch(load_batch(spark, ledger, sheet_rows, targets, work))
        .option("checkpointLocation", f"{work}/checkpoint")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def inbox_stream_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries the inbox stream loads: each workbook once, again only when its content changed."""
    _, ledger, sheet_rows = inbox_tables(spark, data_dir)
    run = run_dir(spark, "inbox-stream")
    targets = load_targets(spark, data_dir, run)
    # A stream starts from a folder or a pattern; as a pattern, the table may be one file or a folder of files.
    inbox = table_path(data_dir, "{file_deliveries}")
    run_inbox_stream(spark, inbox, ledger, sheet_rows, targets, f"{run}/stream")
    decided = spark.read.schema(DECISION_SCHEMA).parquet(f"{run}/stream/loads")
    return decided.select("delivery_id", "path", "content_sha256")
