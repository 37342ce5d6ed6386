"""Landed vendor extracts and stored tables, read with their declared schemas."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator, Sequence
from operator import eq, ge, gt, le, lt

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    EqualTo,
    Filter,
    GreaterThan,
    GreaterThanOrEqual,
    In,
    InputPartition,
    LessThan,
    LessThanOrEqual,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ridelake.tables import FeedSpec, TableSpec


def read_feed(
    spark: SparkSession,
    path: str,
    spec: FeedSpec,
    request_days: Sequence[dt.date] | DataFrame | None = None,
) -> DataFrame:
    """A landed extract, optionally only the given request days.

    A day list is inlined as an ``IN`` filter that reaches the Parquet scan
    (and prunes ``request_date=`` folders when the landing is partitioned);
    a DataFrame of days (column ``day``) is semi-joined instead.
    """
    df = spark.read.schema(spec.schema).parquet(path)
    if request_days is None:
        return df
    if isinstance(request_days, DataFrame):
        return df.join(F.broadcast(request_days.select(F.col("day").alias("request_date"))), "request_date", "left_semi")
    return df.filter(F.col("request_date").isin(list(request_days)))


def read_stored(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """A stored target table as delivered (a Parquet file or folder), in declared column order."""
    return spark.read.schema(spec.schema).parquet(path).select(*spec.columns)


def report_source(spec: FeedSpec, days: Sequence[dt.date], fetch: Callable[[dt.date], pd.DataFrame]) -> type[DataSource]:
    """A Spark data source over a report that is asked for one day at a time.

    ``fetch(day)`` returns the report's rows for one day as a pandas frame in
    the feed's columns, without ``request_date`` and ``load_seq``: these are
    added here, the day asked for and the row's position in the answer.  Each
    of ``days`` is a partition of its own, so executors ask in parallel.
    Filters on ``request_date`` choose the days before anything is asked for,
    where ``spark.sql.python.filterPushdown.enabled`` is on.

    Register the result with ``spark.dataSource.register`` and read it as
    ``spark.read.format(f"{spec.feed}_report").load()``.  Land the rows before
    loading them, so that a rerun does not ask again.
    """
    names = spec.schema.fieldNames()

    class Reader(DataSourceReader):
        def __init__(self) -> None:
            self.days = list(days)

        def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
            tests = {EqualTo: eq, GreaterThan: gt, GreaterThanOrEqual: ge, LessThan: lt, LessThanOrEqual: le, In: lambda day, among: day in among}
            for f in filters:
                if getattr(f, "attribute", None) == ("request_date",) and type(f) in tests:
                    self.days = [d for d in self.days if tests[type(f)](d, f.value)]
                else:
                    yield f

        def partitions(self) -> list[InputPartition]:
            return [InputPartition(d) for d in self.days]

        def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
            if partition is None or partition.value is None:  # no day is left to ask for
                return
            rows = fetch(partition.value).copy()
            rows.insert(0, "load_seq", range(len(rows)))
            rows.insert(0, "request_date", partition.value)
            yield from pa.Table.from_pandas(rows[names], schema=to_arrow_schema(spec.schema), preserve_index=False).to_batches()

    class Report(DataSource):
        @classmethod
        def name(cls) -> str:
            return f"{spec.feed}_report"

        def schema(self) -> StructType:
            return spec.schema

        def reader(self, schema: StructType) -> DataSourceReader:
            return Reader()

    return Report
