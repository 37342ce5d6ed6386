"""Choosing between rows that share a key, and merging rows into a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keeps, per key, the first row by ``order``.

    The rank filter plans as a partial ``WindowGroupLimit`` before the shuffle
    and a final one after it, so a key with many rows sends at most one row
    per map task across the network.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def earliest_request_wins(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The backfill's choice: earliest ``request_date``, then the highest ``load_seq``.

    Days load newest first and each later load overwrites, so the oldest
    request survives; within one extract the last position does.
    """
    return first_per_key(df, keys, [F.col("request_date").asc(), F.col("load_seq").desc()])


def latest_landing_wins(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The stream's choice: latest ``request_date``, then the highest ``load_seq``."""
    return first_per_key(df, keys, [F.col("request_date").desc(), F.col("load_seq").desc()])


def merge_rows(current: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert of rows that carry every column: an incoming row replaces the
    current row with its key, nulls included; nothing is deleted.

    ``incoming`` must hold one row per key.
    """
    kept = current.join(incoming.select(*keys), list(keys), "left_anti")
    return kept.unionByName(incoming.select(*current.columns))


def merge_newest(current: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert in which, per key, the row with the latest origin stays; of equal origins the incoming one.

    Rows of unknown origin are older than any other.
    """
    both = current.withColumn("_new", F.lit(0)).unionByName(incoming.withColumn("_new", F.lit(1)))
    order = [F.col("_request_date").desc_nulls_last(), F.col("_load_seq").desc_nulls_last(), F.col("_new").desc()]
    return first_per_key(both, keys, order).drop("_new")


def merge_first_file(current: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert in which, per key, the row from the smallest file path stays among rows of one run.

    A row of another run always gives way, and of one file's rows the incoming one stays.
    So a run gives the same table however its files are split into upserts.
    """
    both = current.withColumn("_new", F.lit(0)).unionByName(incoming.withColumn("_new", F.lit(1)))
    # There are two rows per key at most; those of one run differ in ``_new`` alone or in their path.
    run = F.max(F.when(F.col("_new") == 1, F.col("_run"))).over(Window.partitionBy(*keys))
    ours = F.coalesce(F.col("_new") == 1, F.lit(False)) | F.coalesce(F.col("_run") == run, F.lit(False))
    order = [F.col("_ours").desc(), F.col("_path").asc_nulls_last(), F.col("_new").desc()]
    return first_per_key(both.withColumn("_ours", ours), keys, order).drop("_new", "_ours")


def merge_supplied(current: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert where ``incoming`` supplies only some columns.

    On a key match every supplied column is overwritten, even by null;
    unsupplied columns keep their value, a key-only row changes nothing, and
    nothing is deleted.  A presence flag, not ``coalesce``, tells a supplied
    null from a missing row.
    """
    supplied = [c for c in incoming.columns if c not in keys]
    inc = incoming.withColumn("_present", F.lit(True))
    for c in supplied:
        inc = inc.withColumnRenamed(c, f"_in_{c}")
    joined = current.join(inc, list(keys), "full_outer")
    out = []
    for c in current.columns:
        if c in keys:
            out.append(F.col(c))
        elif c in supplied:
            out.append(F.when(F.col("_present"), F.col(f"_in_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def first_file_wins(df: DataFrame, keys: Sequence[str], file_col: str, value_col: str) -> DataFrame:
    """Per key, the value from the smallest ``file_col`` and, as ``_path``, that file; values of other files are not added."""
    return df.groupBy(*keys).agg(F.min_by(value_col, file_col).alias(value_col), F.min(file_col).alias("_path"))
