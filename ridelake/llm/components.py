"""Connected components of a link table of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.session import run_dir


def staged(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` to a new table in the shared folder and reads it back: computed once, safe if executors go."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id reaches, as (id, component).

    ``links`` has columns ``a`` and ``b``; their direction and repeats do not
    matter.  Alternates two steps until nothing changes: every id hands its
    larger neighbours to the smallest id it sees, then its smaller ones.  The
    link table never grows, and it ends as one star around each smallest id.
    The number of rounds grows with the logarithm of the longest chain.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct()
    links, before = staged(links, "links"), None
    while True:
        # Summed ids fall with every change, so equal sums mean that nothing moved.
        now = links.agg(F.count("*"), F.sum(F.col("a").cast("decimal(38,0)")), F.sum(F.col("b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
        before = now
        both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        links = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        joined = links.join(least, "a")
        moved = joined.filter("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = staged(moved.union(least.select("a", F.col("m").alias("b"))).distinct(), "links")
