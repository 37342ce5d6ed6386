"""Keyed Parquet tables: read, create, upsert touched partitions, append unique keys.

No table format with ``MERGE`` is assumed.  An upsert stores its incoming rows
once, merges them with the target partitions they touch, and stores the merged
partitions beside the table before it replaces any.  If it is stopped while
replacing, the next upsert finds the stored partitions and finishes the job
first, so no stored row is lost.
"""

from __future__ import annotations

import time
import uuid
import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.operators.merge import first_per_key, merge_rows, merge_supplied
from ridelake.session import run_dir
from ridelake.tables import TableSpec


def _hadoop(spark: SparkSession, path: str):
    """The path and its file system, as Hadoop objects."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _hadoop(spark, path)
    return bool(fs.exists(hpath))


def empty_table(spark: SparkSession, spec: TableSpec) -> DataFrame:
    return spark.createDataFrame([], spec.schema)


def read_target(spark: SparkSession, path: str, spec: TableSpec, with_partition: bool = False) -> DataFrame:
    """The target's rows in declared column order; empty when the table does not exist yet."""
    if not path_exists(spark, path):
        df = empty_table(spark, spec)
        if with_partition and spec.derived_partition:
            df = df.withColumn(spec.partition_col, spec.partition_expr())
        return df
    df = spark.read.schema(spec.stored_schema).parquet(path)
    cols = spec.columns + ([spec.partition_col] if with_partition and spec.derived_partition else [])
    return df.select(*cols)


def with_partition(df: DataFrame, spec: TableSpec) -> DataFrame:
    if spec.derived_partition:
        return df.withColumn(spec.partition_col, spec.partition_expr())
    return df


def stored_rows(df: DataFrame, spec: TableSpec) -> DataFrame:
    """The columns as stored: the table's own, the row's origin (null where ``df`` has none), the partition."""
    origin = [F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in spec.origin]
    return with_partition(df.select(*spec.columns, *origin), spec)


def _writer(df: DataFrame, spec: TableSpec):
    # Group rows of one partition into few tasks so each partition folder gets
    # few files; under adaptive execution a rebalance also splits a partition
    # that holds a large share of the rows instead of sending it to one task.
    df = df.hint("rebalance", spec.partition_col)
    return df.write.partitionBy(spec.partition_col)


def replace_table(df: DataFrame, path: str, spec: TableSpec) -> None:
    """Writes ``df`` as the whole table, replacing whatever was there."""
    _writer(stored_rows(df, spec), spec).mode("overwrite").parquet(path)


def stored_days(spark: SparkSession, path: str, spec: TableSpec) -> list[dt.date]:
    """The partition days or months that the table at ``path`` holds rows for, from its folders alone.

    No data is read: a folder counts once the footer of one of its files tells of a row.
    """
    if not path_exists(spark, path):
        return []
    folder, fs = _hadoop(spark, path)
    parquet = spark.sparkContext._jvm.org.apache.parquet.hadoop
    conf = spark.sparkContext._jsc.hadoopConfiguration()

    def has_rows(part) -> bool:
        for file in fs.listStatus(part.getPath()):
            if file.isFile() and file.getPath().getName()[0] not in "._":
                reader = parquet.ParquetFileReader.open(parquet.util.HadoopInputFile.fromPath(file.getPath(), conf))
                rows = reader.getRecordCount()
                reader.close()
                if rows:
                    return True
        return False

    found, prefix = [], f"{spec.partition_col}="
    for part in fs.listStatus(folder):
        value = part.getPath().getName().removeprefix(prefix)
        if part.getPath().getName().startswith(prefix) and value != "__HIVE_DEFAULT_PARTITION__" and has_rows(part):
            found.append(dt.date.fromisoformat(value))
    return sorted(found)


def create_if_missing(spark: SparkSession, path: str, spec: TableSpec) -> None:
    """Creates an empty table with the declared schema when none exists."""
    if not path_exists(spark, path):
        stored_rows(empty_table(spark, spec), spec).write.partitionBy(spec.partition_col).parquet(path)


def replace_partitions(df: DataFrame, path: str, spec: TableSpec) -> None:
    """Replaces only the partitions ``df`` has rows for."""
    (
        _writer(df, spec)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .parquet(path)
    )


def partition_values(df: DataFrame, spec: TableSpec) -> list:
    """The distinct partition values of rows in the table's columns (a list bounded by the calendar)."""
    return [r[0] for r in with_partition(df.select(*spec.columns), spec).select(spec.partition_col).distinct().collect()]


def rows_beside(spark: SparkSession, path: str, batch: DataFrame, spec: TableSpec) -> DataFrame:
    """The stored rows of the partitions that ``batch`` has rows for; no other folder is read."""
    stored = read_target(spark, path, spec, with_partition=True)
    return stored.filter(F.col(spec.partition_col).isin(partition_values(batch, spec)))


def _merges_dir(path: str) -> str:
    return f"{path.rstrip('/')}_merges"


def finish_merges(spark: SparkSession, path: str, spec: TableSpec) -> None:
    """Finishes a replacement of partitions that an earlier, stopped upsert began."""
    folder, fs = _hadoop(spark, _merges_dir(path))
    if not fs.exists(folder):
        return
    for name in sorted(status.getPath().getName() for status in fs.listStatus(folder)):
        merge = f"{_merges_dir(path)}/{name}"
        if path_exists(spark, f"{merge}/ready") and not path_exists(spark, f"{merge}/done"):
            _replace_from(spark, merge, path, spec)


def _remove(spark: SparkSession, path: str) -> None:
    """Deletes a folder that this run made."""
    hpath, fs = _hadoop(spark, path)
    fs.delete(hpath, True)


def _mark(spark: SparkSession, path: str) -> None:
    hpath, fs = _hadoop(spark, path)
    fs.create(hpath, True).close()


def _replace_from(spark: SparkSession, merge: str, path: str, spec: TableSpec) -> None:
    replace_partitions(spark.read.schema(spec.stored_schema).parquet(f"{merge}/rows"), path, spec)
    _mark(spark, f"{merge}/done")


def upsert(
    spark: SparkSession,
    incoming: DataFrame,
    path: str,
    spec: TableSpec,
    merge: Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame] = merge_rows,
) -> list:
    """Upserts ``incoming`` (one row per key, every column supplied) into the table at ``path``.

    Returns the partition values rewritten.  ``merge`` says which of a stored
    and an incoming row with one key stays; by default the incoming one does.
    ``incoming`` is computed once.  One upsert at a time may run on a table.
    """
    return _upsert(spark, stored_rows(incoming, spec), path, spec, merge)


def upsert_supplied(spark: SparkSession, incoming: DataFrame, path: str, spec: TableSpec) -> list:
    """Upserts rows (one per key) that supply the key and only some of the other columns.

    Supplied columns overwrite, even with null.  Columns that ``incoming``
    lacks keep their stored value, and are null in rows with a new key.
    Returns the partition values rewritten.
    """
    given = [c for c in spec.columns if c in incoming.columns]
    return _upsert(spark, with_partition(incoming.select(*given), spec), path, spec, merge_supplied)


def _upsert(spark: SparkSession, incoming: DataFrame, path: str, spec: TableSpec, merge: Callable) -> list:
    finish_merges(spark, path, spec)
    fresh = run_dir(spark, spec.name)
    incoming.write.parquet(fresh)
    inc = spark.read.schema(incoming.schema).parquet(fresh)
    # A list bounded by the calendar; as a literal filter it prunes folders at file listing.
    parts = [r[0] for r in inc.select(spec.partition_col).distinct().collect()]
    create_if_missing(spark, path, spec)
    if not parts:
        _remove(spark, fresh)
        return []
    current = spark.read.schema(spec.stored_schema).parquet(path).filter(F.col(spec.partition_col).isin(parts))
    keys = list(spec.keys) + ([spec.partition_col] if spec.derived_partition else [])
    merged = merge(current, inc, keys).select(*current.columns)
    made_here = not path_exists(spark, _merges_dir(path))
    store = f"{_merges_dir(path)}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    merged.write.parquet(f"{store}/rows")
    _mark(spark, f"{store}/ready")
    _replace_from(spark, store, path, spec)
    for done in (_merges_dir(path) if made_here else store, fresh):
        _remove(spark, done)
    return parts


def key_conflicts(batch: DataFrame, current: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys of ``batch`` that repeat within it or are already in ``current``.

    Columns: the keys, ``batch_rows`` and ``in_store``.
    """
    counts = batch.groupBy(*keys).agg(F.count(F.lit(1)).alias("batch_rows"))
    stored = current.select(*keys).distinct().withColumn("in_store", F.lit(True))
    joined = counts.join(stored, list(keys), "left")
    joined = joined.withColumn("in_store", F.coalesce(F.col("in_store"), F.lit(False)))
    return joined.filter((F.col("batch_rows") >= 2) | F.col("in_store"))


class KeyConflictError(RuntimeError):
    """An append would break the table's key."""


def append_unique(
    spark: SparkSession,
    batch: DataFrame,
    path: str,
    spec: TableSpec,
    order: Sequence,
    staging: str,
    on_conflict: str = "error",
) -> DataFrame:
    """Appends ``batch`` to the table, keeping its key unique.

    ``on_conflict='error'`` writes nothing when any key repeats in the batch
    or is already stored; ``'skip'`` drops such rows, keeping the first by
    ``order`` of keys new to the table.  Returns the rows appended, read
    back from ``staging`` (a fresh folder of this run) so that they do not
    depend on the table after the append.
    """
    keys = list(spec.keys)
    batch.write.mode("overwrite").parquet(f"{staging}/batch")
    batch = spark.read.schema(batch.schema).parquet(f"{staging}/batch")
    current = rows_beside(spark, path, batch, spec)
    if on_conflict == "error":
        conflicts = key_conflicts(batch, current, keys)
        if conflicts.limit(1).count() > 0:
            raise KeyConflictError(f"append to {spec.name} would repeat keys")
        rows = batch.select(*spec.columns)
    elif on_conflict == "skip":
        fresh = batch.join(current.select(*keys), keys, "left_anti")
        rows = first_per_key(fresh, keys, order).select(*spec.columns)
    else:
        raise ValueError(f"unknown on_conflict mode {on_conflict!r}")
    rows.write.mode("overwrite").parquet(f"{staging}/append")
    staged = spark.read.schema(spec.schema).parquet(f"{staging}/append")
    _writer(stored_rows(staged, spec), spec).mode("append").parquet(path)
    return staged
