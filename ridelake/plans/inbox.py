"""The inbox: which deliveries to load, and which no load will take.

Workbooks are left in place.  A path is loaded once, and again only when a
delivery changes its content; the ledger of earlier loads, keyed by path and
content hash, is what tells an unchanged resend from a corrected file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.functions.names import (
    CONNECTOR_FILE,
    CONNECTOR_FOLDER,
    MONTHLY_FOLDER,
    ROSTER_FOLDER,
    base_name,
    is_lock_file,
    is_workbook,
)
from ridelake.operators.writes import replace_table
from ridelake.plans import connector, monthly, roster
from ridelake.session import run_dir, table_path
from ridelake.sources.inbox import LEDGER_SCHEMA, inbox_tables, latest_deliveries, latest_loads
from ridelake.sources.landed import read_stored
from ridelake.tables import BLOCK_RIDERSHIP, HC_RIDERSHIP, OPERATORS

REASON_LOCK_FILE = "lock_file"
REASON_NOT_WORKBOOK = "not_workbook"
REASON_NAME_FORM = "name_form"


def pending_workbooks(deliveries: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per workbook path, its latest delivery when its content differs from the last recorded load."""
    latest = latest_deliveries(deliveries, is_workbook(F.col("path")))
    joined = latest.join(latest_loads(ledger), "path", "left")
    changed = ~F.col("content_sha256").eqNullSafe(F.col("loaded_sha256"))
    return joined.filter(F.col("loaded_sha256").isNull() | changed).select("path", "delivery_id", "content_sha256")


def ignored_deliveries(deliveries: DataFrame) -> DataFrame:
    """Deliveries no workbook load takes, with the first reason that applies."""
    path = F.col("path")
    name_ok = base_name(path).rlike(CONNECTOR_FILE)
    reason = (
        F.when(is_lock_file(path), F.lit(REASON_LOCK_FILE))
        .when(~path.endswith(".xlsx"), F.lit(REASON_NOT_WORKBOOK))
        .when(path.startswith(CONNECTOR_FOLDER) & ~name_ok, F.lit(REASON_NAME_FORM))
    )
    return deliveries.select("delivery_id", "path", reason.alias("reason")).filter(F.col("reason").isNotNull())


def load_deliveries(
    spark: SparkSession, deliveries: DataFrame, sheet_rows: DataFrame, targets: dict[str, str], staging: str, run: str
) -> None:
    """Runs each delivery through the load its folder names and records the loaded ones in the ledger.

    Several deliveries of one path load one after another as they arrived, so
    the last one's rows stay and its ledger entry is the latest.  Calls that
    name the same ``run`` give the same connector table as a single call.

    ``targets`` names the tables: ``connector``, ``monthly``, ``roster`` and
    ``ledger``.  A monthly grid without date headers loads nothing and gets
    no ledger entry, so it stays pending; the ledger is appended only after
    the loads succeeded.
    """
    arrival = Window.partitionBy("path").orderBy("delivered_at", "delivery_id")
    numbered = deliveries.withColumn("_turn", F.row_number().over(arrival))
    for turn in range(1, (numbered.agg(F.max("_turn")).first()[0] or 0) + 1):
        _load_once(spark, numbered.filter(F.col("_turn") == turn).drop("_turn"), sheet_rows, targets, f"{staging}/{turn}", run)


def _load_once(
    spark: SparkSession, deliveries: DataFrame, sheet_rows: DataFrame, targets: dict[str, str], staging: str, run: str
) -> None:
    """Loads deliveries of different paths; folders without one are passed over."""
    conn, grids, rosters = (deliveries.filter(F.col("path").startswith(f)) for f in (CONNECTOR_FOLDER, MONTHLY_FOLDER, ROSTER_FOLDER))
    if not conn.isEmpty():
        connector.load_connector(spark, conn, sheet_rows, targets["connector"], f"{staging}/connector", run)
    if not grids.isEmpty():
        no_ledger = spark.createDataFrame([], LEDGER_SCHEMA)
        monthly.load_monthly(spark, grids, no_ledger, sheet_rows, targets["monthly"], targets["ledger"], f"{staging}/monthly")
    if not rosters.isEmpty():
        roster.load_roster(spark, rosters, sheet_rows, targets["roster"], f"{staging}/roster")
    loaded = connector.connector_files(conn).select("path").unionByName(roster.roster_files(rosters).select("path"))
    entries = deliveries.join(loaded, "path", "left_semi").select(
        "path",
        "content_sha256",
        F.localtimestamp().alias("loaded_at"),
        F.lit(None).cast("bigint").alias("rows_loaded"),
    )
    entries.write.mode("append").parquet(targets["ledger"])


def not_recorded(deliveries: DataFrame, ledger: DataFrame) -> DataFrame:
    """Deliveries without a ledger entry of their own, so that a repeated batch loads only what it still owes.

    Entries made since a content first arrived are dealt to its deliveries in order.
    """
    same = Window.partitionBy("path", "content_sha256")
    nth = deliveries.withColumn("_nth", F.row_number().over(same.orderBy("delivered_at", "delivery_id")))
    nth = nth.withColumn("_since", F.min("delivered_at").over(same))
    entries = ledger.select(F.col("path").alias("_path"), F.col("content_sha256").alias("_sha256"), "loaded_at")
    own = (F.col("_path") == F.col("path")) & (F.col("_sha256") == F.col("content_sha256")) & (F.col("loaded_at") >= F.col("_since"))
    counts = nth.join(entries, own).groupBy("delivery_id").agg(F.count("*").alias("_entries"))
    kept = nth.join(counts, "delivery_id", "left").filter(F.coalesce("_entries", F.lit(0)) < F.col("_nth"))
    return kept.select(*deliveries.columns)


def ingest_pending(
    spark: SparkSession,
    deliveries: DataFrame,
    ledger: DataFrame,
    sheet_rows: DataFrame,
    targets: dict[str, str],
    staging: str,
) -> DataFrame:
    """Loads every workbook whose latest delivery is new or changed since its last recorded load.

    Inputs stay where they are.  Returns the deliveries taken (staged, so the
    answer does not change as the ledger grows).
    """
    pending = pending_workbooks(deliveries, ledger).join(
        deliveries.select("delivery_id", "delivered_at", "size_bytes"), "delivery_id"
    )
    pending.write.mode("overwrite").parquet(f"{staging}/pending")
    taken = spark.read.parquet(f"{staging}/pending")
    load_deliveries(spark, taken, sheet_rows, targets, f"{staging}/loads", run=staging)
    return taken.select("path", "delivery_id", "content_sha256")


def load_targets(spark: SparkSession, data_dir: str, run: str) -> dict[str, str]:
    """Tables of one run to load workbooks into; the roster table starts with the stored rows."""
    targets = {
        "connector": f"{run}/{HC_RIDERSHIP.name}",
        "monthly": f"{run}/{BLOCK_RIDERSHIP.name}",
        "roster": f"{run}/{OPERATORS.name}",
        "ledger": f"{run}/load_ledger",
    }
    replace_table(read_stored(spark, table_path(data_dir, "stored_operators"), OPERATORS), targets["roster"], OPERATORS)
    return targets


def workbook_ingest_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads inbox workbooks, each path once and again only when its content changed; the deliveries taken."""
    deliveries, ledger, sheet_rows = inbox_tables(spark, data_dir)
    run = run_dir(spark, "inbox-pending")
    return ingest_pending(spark, deliveries, ledger, sheet_rows, load_targets(spark, data_dir, run), f"{run}/staging")


def inbox_ignored_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inbox deliveries that no workbook load will take, with the reason."""
    deliveries, _, _ = inbox_tables(spark, data_dir)
    return ignored_deliveries(deliveries)
