"""Bring landed feed rows to a target's names and checks.

Rows are never dropped silently: every offered row leaves with a ``reason``
that is null when it may be stored, or names the first check it failed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.tables import FeedSpec

# A wall-clock time of day, hours 00-23.
HH_MM_SS = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"

REASON_NULL_KEY = "null_key"
REASON_BAD_TIME = "bad_time"
REASON_TOO_LONG = "too_long"
REJECT_REASONS = (REASON_NULL_KEY, REASON_BAD_TIME, REASON_TOO_LONG)


def _any(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds) if conds else F.lit(False)


def missing_to_null(df: DataFrame, spec: FeedSpec) -> DataFrame:
    """Turns the feed's text stand-ins for a missing value ('NaT', '', 'nan') into null."""
    for column, forms in spec.text_nulls.items():
        df = df.withColumn(column, F.when(~F.col(column).isin(*forms), F.col(column)))
    return df


def reject_reason(spec: FeedSpec) -> Column:
    """The first failed check of a feed row (feed column names), or null.

    Order: a null key column, then a time that is not ``HH:mm:ss``, then a
    value longer than the target's declared length.
    """
    null_key = _any([F.col(spec.feed_name(k)).isNull() for k in spec.target.keys])
    bad_time = _any([F.col(c).isNotNull() & ~F.col(c).rlike(HH_MM_SS) for c in spec.time_columns])
    too_long = _any(
        [F.coalesce(F.length(spec.feed_name(c)) > n, F.lit(False)) for c, n in spec.target.lengths.items()]
    )
    return (
        F.when(null_key, F.lit(REASON_NULL_KEY))
        .when(bad_time, F.lit(REASON_BAD_TIME))
        .when(too_long, F.lit(REASON_TOO_LONG))
    )


def conform_feed(df: DataFrame, spec: FeedSpec) -> DataFrame:
    """``request_date, load_seq``, the target's columns in target order, and ``reason``."""
    df = missing_to_null(df, spec).withColumn("reason", reject_reason(spec))
    cols = [F.col(spec.feed_name(c)).alias(c) for c in spec.target.columns]
    return df.select("request_date", "load_seq", *cols, "reason")


def distinct_positions(df: DataFrame) -> DataFrame:
    """One row per extract position ``(request_date, load_seq)``.

    A re-landed extract repeats earlier rows exactly, so which copy survives
    does not matter.
    """
    return df.dropDuplicates(["request_date", "load_seq"])
