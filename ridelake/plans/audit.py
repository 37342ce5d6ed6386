"""Audit of stored target tables: keys present and unique, values within declared lengths."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.session import table_path
from ridelake.sources.landed import read_stored
from ridelake.tables import ARRIVALS, BOARDINGS, OPERATORS, RUNTIMES, TableSpec

# Delivered snapshots of the target tables, by the name they are delivered under.
STORED_TABLES = {
    "stored_arrivals": ARRIVALS,
    "stored_boardings": BOARDINGS,
    "stored_runtimes": RUNTIMES,
    "stored_operators": OPERATORS,
}

CHECKS = ("null_key", "duplicate_key", "too_long")


def audit_table(table: DataFrame, spec: TableSpec, name: str) -> DataFrame:
    """One row per check: ``table_name, check, violations, rows``.

    A single shuffle by key: per key the row count and flagged rows are
    combined map-side, then summed into one row.
    """
    null_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in spec.keys])
    too_long = reduce(
        lambda a, b: a | b, [F.coalesce(F.length(c) > n, F.lit(False)) for c, n in spec.lengths.items()]
    )
    per_key = table.groupBy(*spec.keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(null_key).alias("nulls"),
        F.count_if(too_long).alias("long"),
    )
    totals = per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum("nulls"), F.lit(0)).cast("bigint").alias("null_key"),
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("duplicate_key"),
        F.coalesce(F.sum("long"), F.lit(0)).cast("bigint").alias("too_long"),
    )
    stack = ", ".join(f"'{c}', {c}" for c in CHECKS)
    return totals.selectExpr(
        f"'{name}' as table_name", f"stack({len(CHECKS)}, {stack}) as (`check`, violations)", "rows"
    )


def target_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null keys, duplicate keys and over-long values in each stored target table."""
    parts = [
        audit_table(read_stored(spark, table_path(data_dir, name), spec), spec, name)
        for name, spec in STORED_TABLES.items()
    ]
    return reduce(DataFrame.unionByName, parts)
