"""The file inbox: deliveries, the load ledger and decoded sheet rows.

``file_deliveries`` lists every file that arrived (a path may arrive again,
unchanged or corrected); ``load_ledger`` records what earlier runs loaded;
``sheet_rows`` holds every row of every sheet of every delivered workbook,
keyed by delivery.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.operators.merge import first_per_key
from ridelake.session import table_path

CELL = T.StructType(
    [
        T.StructField("text", T.StringType()),
        T.StructField("number", T.DoubleType()),
        T.StructField("ts", T.TimestampNTZType()),
    ]
)

DELIVERIES_SCHEMA = T.StructType(
    [
        T.StructField("delivery_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("delivered_at", T.TimestampNTZType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("content_sha256", T.StringType()),
    ]
)

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("content_sha256", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
        T.StructField("rows_loaded", T.LongType()),
    ]
)

SHEET_ROWS_SCHEMA = T.StructType(
    [
        T.StructField("delivery_id", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("sheet_idx", T.IntegerType()),
        T.StructField("sheet_name", T.StringType()),
        T.StructField("row_idx", T.LongType()),
        T.StructField("cells", T.ArrayType(CELL)),
    ]
)


def read_deliveries(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(DELIVERIES_SCHEMA).parquet(path)


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LEDGER_SCHEMA).parquet(path)


def read_sheet_rows(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SHEET_ROWS_SCHEMA).parquet(path)


def inbox_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Deliveries, ledger and sheet rows from one data folder."""
    return (
        read_deliveries(spark, table_path(data_dir, "file_deliveries")),
        read_ledger(spark, table_path(data_dir, "load_ledger")),
        read_sheet_rows(spark, table_path(data_dir, "sheet_rows")),
    )


def latest_deliveries(deliveries: DataFrame, where: Column | None = None) -> DataFrame:
    """Per path, its latest delivery: latest ``delivered_at``, then highest ``delivery_id``."""
    if where is not None:
        deliveries = deliveries.filter(where)
    return first_per_key(deliveries, ["path"], [F.col("delivered_at").desc(), F.col("delivery_id").desc()])


def latest_loads(ledger: DataFrame) -> DataFrame:
    """Per path, the ledger entry with the latest ``loaded_at``: ``path, loaded_sha256``."""
    latest = first_per_key(ledger, ["path"], [F.col("loaded_at").desc(), F.col("content_sha256").desc()])
    return latest.select("path", F.col("content_sha256").alias("loaded_sha256"))


def unchanged_since_load(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Adds ``unchanged``: the file's hash equals that of its path's latest recorded load."""
    joined = files.join(latest_loads(ledger), "path", "left")
    same = F.col("content_sha256").isNotNull() & (F.col("content_sha256") == F.col("loaded_sha256"))
    return joined.withColumn("unchanged", F.coalesce(same, F.lit(False))).drop("loaded_sha256")


def rows_of(sheet_rows: DataFrame, files: DataFrame) -> DataFrame:
    """Sheet rows of the chosen deliveries, with every column of ``files`` attached.

    The file list is joined, not broadcast by hand: adaptive execution turns
    the join into a broadcast when the list proves small at run time.
    """
    return sheet_rows.join(files, "delivery_id", "inner")
