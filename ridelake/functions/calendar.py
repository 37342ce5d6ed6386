"""Calendar helpers: day spines and day ranks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def date_spine(spark: SparkSession, start: dt.date, end: dt.date, name: str = "day") -> DataFrame:
    """One row per calendar day from ``start`` to ``end``, both included.

    Empty when ``end`` is before ``start`` (``sequence`` would count down).
    The spine is generated on executors from a single seed row, so a long
    range never passes through the driver.
    """
    seed = spark.range(1).select(F.lit(start).alias("s"), F.lit(end).alias("e"))
    days = F.when(F.col("s") <= F.col("e"), F.sequence("s", "e", F.expr("interval 1 day")))
    return seed.select(F.explode(days).alias(name))


def newest_first(days: DataFrame, column: str = "day", rank: str = "rank") -> DataFrame:
    """Adds a gap-free rank from the newest day (1) to the oldest.

    Only for day lists, whose size is bounded by the calendar range; the
    window has no partition key on purpose.
    """
    w = Window.orderBy(F.col(column).desc())
    return days.withColumn(rank, F.row_number().over(w).cast("int"))
