"""What earlier backfills left behind: failed feeds, and how stored rows differ from the landed extracts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.plans.feeds import chosen_rows, offered_rows
from ridelake.session import table_path
from ridelake.sources.landed import read_stored
from ridelake.tables import FEEDS


def backfill_failures(requests: DataFrame) -> DataFrame:
    """Runs whose last request for a feed failed: the error, what still loaded, and the run that made up for it.

    A failed request that the run followed with another for the same feed did
    not stop it.
    """
    when = [F.col("requested_at").desc(), F.col("request_id").desc()]
    good = F.col("error").isNull()
    # Read backwards in time, the last good request seen so far is the first later one.
    later = Window.partitionBy("feed", "request_date").orderBy(*when).rowsBetween(Window.unboundedPreceding, -1)
    rows = requests.withColumn("recovered_run_id", F.last(F.when(good, F.col("run_id")), ignorenulls=True).over(later))
    last = F.max_by(F.struct("request_date", "requested_at", "error", "recovered_run_id"), F.struct("requested_at", "request_id"))
    feeds = rows.groupBy("run_id", "feed").agg(last.alias("last"), F.count_distinct(F.when(good, F.col("request_date"))).alias("days_fetched"))
    loaded = feeds.groupBy("run_id").agg(F.sort_array(F.collect_set(F.when(F.col("last.error").isNull(), F.col("feed")))).alias("feeds_loaded"))
    failed = feeds.filter(F.col("last.error").isNotNull()).join(loaded, "run_id")
    return failed.select("run_id", "feed", "last.request_date", F.col("last.requested_at").alias("stopped_at"), "last.error", "days_fetched", "feeds_loaded", "last.recovered_run_id")


def drift(stored: DataFrame, landed: DataFrame, keys: list[str], day) -> DataFrame:
    """Per day: keys whose rows agree, differ, or are on one side only.  Both sides have one row per key."""
    rest = [c for c in stored.columns if c not in keys]
    side = lambda df, name: df.select(*keys, F.struct(*rest).alias(name))
    both = side(stored, "stored").join(side(landed, "landed"), keys, "full_outer")
    has = {name: F.col(name).isNotNull() for name in ("stored", "landed")}
    same = F.col("stored").eqNullSafe(F.col("landed"))
    return both.groupBy(day.alias("day")).agg(
        F.count_if(has["stored"] & has["landed"] & same).alias("unchanged"),
        F.count_if(has["stored"] & has["landed"] & ~same).alias("changed"),
        F.count_if(~has["stored"]).alias("only_landed"),
        F.count_if(~has["landed"]).alias("only_stored"),
    )


# ---------------------------------------------------------------- query entry points


def feed_backfill_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and feed, the error that stopped the feed's backfill."""
    return backfill_failures(spark.read.parquet(table_path(data_dir, "feed_requests")))


def stored_feed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and day, what a forced reload of all landed extracts would confirm, change or add."""
    parts = []
    for name, spec in FEEDS.items():
        stored = read_stored(spark, table_path(data_dir, spec.stored_table), spec.target)
        landed = chosen_rows(offered_rows(spark, table_path(data_dir, spec.feed_table), spec), spec)
        counts = drift(stored, landed.select(*spec.target.columns), list(spec.target.keys), spec.target.partition_expr())
        parts.append(counts.select(F.lit(name).alias("feed"), "*"))
    return reduce(DataFrame.unionByName, parts)
