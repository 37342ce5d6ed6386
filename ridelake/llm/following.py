"""Each document beside the one that follows it by id, whatever the size of the table."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.components import staged
from ridelake.llm.texts import map_batches, sample_rows

IDS_PER_RANGE = 50  # sampled ids from which the bounds of a range are taken


def with_next(documents: DataFrame) -> DataFrame:
    """(doc_id, text, next): every text and the one after it by ascending ``doc_id``; the last is followed by the first.

    Documents are dealt by ranges of ids, and the first document of each range
    also goes to the range before it.  Bounds are ids of the table itself.  A
    null text is empty; rows without an id come first, and rows that share an
    id follow each other by their text.
    """
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ids = docs.select("doc_id").filter(F.col("doc_id").isNotNull())
    sampled = sorted(r[0] for r in sample_rows(ids, "doc_id", parts * IDS_PER_RANGE).collect())
    lowest = ids.agg(F.min("doc_id")).first()[0]
    firsts = sorted({*sampled[:: max(1, len(sampled) // parts)], lowest} - {None})
    bounds = F.array(*[F.lit(x).cast("long") for x in firsts]) if firsts else F.array().cast("array<long>")
    own = F.greatest(F.size(F.filter(bounds, lambda x: x <= F.col("doc_id"))) - 1, F.lit(0))
    own = F.coalesce(F.when(F.col("doc_id").isNotNull(), own), F.lit(0))
    dealt = docs.select("doc_id", "text", own.alias("range"))
    # Each range sends its first row to the range before; ids alone tell which rows that can be.
    place = F.coalesce("doc_id", F.lit(-(1 << 63)))
    lows = dealt.groupBy("range").agg(F.min(place).alias("low"))  # one row per range
    smallest = dealt.join(F.broadcast(lows), "range").filter(place == F.col("low"))
    smallest = staged(smallest.groupBy("range").agg(F.min(F.struct("doc_id", "text")).alias("row")), "range-firsts")
    there = [r[0] for r in smallest.select("range").orderBy("range").collect()]
    before = F.create_map(*[F.lit(x) for i, r in enumerate(there) for x in (r, there[i - 1])]) if there else F.create_map().cast("map<int,int>")
    guests = smallest.select("row.doc_id", "row.text", before[F.col("range")].alias("range"), F.lit(True).alias("guest"))
    rows = dealt.withColumn("guest", F.lit(False)).unionByName(guests)
    rows = rows.repartition("range").sortWithinPartitions("range", "guest", "doc_id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            out = []
            for row in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "guest", "range")), strict=True):
                if held is not None and not held[2]:
                    out.append((held[0], held[1], row[1]))
                held = row
            if out:
                columns = list(zip(*out, strict=True))
                yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), *(pa.array(c, pa.string()) for c in columns[1:])], names=["doc_id", "text", "next"])

    return map_batches(rows, run, "doc_id long, text string, next string")
