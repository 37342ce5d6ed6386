"""Near-duplicate embeddings by sorted projection passes.

Every pass gives each vector a row of random hashes (on which side of random
planes it lies), sorts all vectors by them, and compares each vector with the
``WINDOW`` vectors behind it.  Near vectors share most hashes and so stand
close in many passes; pairs confirmed by their exact cosine are united across
passes.  The more vectors there are, the more of them come between two near
ones, so the number of passes follows from the row count: a pair at the linking
cosine meets in at least one pass with a chance of ``RECALL``.  Only connections are taken from the passes.  How many links a vector
has is then counted within its component, so dense groups lose no link to the
bounded window: members within half the linking angle of the component's mean
are all linked to each other and are counted without being compared; the rest
are compared with the whole component in blocks.

Equal vectors are one class with a count.  Defined results: vectors that are
null, empty or all zero, or hold null or non-finite numbers, link with nothing;
vectors of different lengths are never linked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.components import components, staged
from ridelake.llm.texts import map_batches
from ridelake.session import table_path

LINKED_FROM = 0.95
RECALL = 0.995  # chance that two vectors just near enough to be linked meet in a pass
WINDOW = 12
HASHES = 60  # random planes of one pass, the first ones matter most for the order
BLOCK = 512  # vectors of one component that are compared at a time


def _matrix(column: pa.Array) -> np.ndarray:
    """Unit vectors of a batch of equally long lists, in double precision."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    found = flat.reshape(len(column), -1)
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def _runs(*columns: np.ndarray) -> np.ndarray:
    """Cuts between rows whose columns differ, ends included."""
    new = np.zeros(len(columns[0]) + 1, bool)
    new[[0, -1]] = True
    for c in columns:
        new[1:-1] |= c[1:] != c[:-1]
    return np.flatnonzero(new)


def _pass_codes(units: np.ndarray, passes: int) -> np.ndarray:
    planes = np.random.default_rng(95).normal(size=(units.shape[1], passes * HASHES))
    sides = (units @ planes > 0).reshape(len(units), passes, HASHES)
    return sides @ (1 << np.arange(HASHES - 1, -1, -1, dtype=np.int64))


def passes_for(rows: int, least: float = LINKED_FROM, window: int = WINDOW) -> int:
    """Passes after which a pair at cosine ``least`` among ``rows`` vectors has met with a chance of ``RECALL``.

    Two vectors meet in a pass if they agree on so many first hashes that no more
    than half a window of vectors is expected to share them.
    """
    agree = 1 - np.arccos(np.clip(least, -1, 1)) / np.pi
    meet = agree ** np.log2(max(2.0, 2 * rows / window))
    return max(1, int(np.ceil(np.log(1 - RECALL) / np.log1p(-min(meet, 1 - 1e-9)))))


_ROW = "pass: int, size: int, code: long, id: long, embedding: array<float>"


def neighbour_links(classes: DataFrame, least: float = LINKED_FROM, passes: int | None = None, window: int = WINDOW) -> DataFrame:
    """Links (a, b) between ids whose vectors a chain of confirmed neighbours joins."""
    passes = passes or passes_for(classes.count(), least, window)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.diff(batch.column("embedding").offsets.to_numpy())
            order = np.argsort(sizes, kind="stable")
            cuts = _runs(sizes[order])
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                part = batch.take(pa.array(order[a:b]))
                codes = _pass_codes(_matrix(part.column("embedding")), passes)
                for i in range(passes):
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(b - a, i), pa.int32()), pa.array(sizes[order[a:b]], pa.int32()), pa.array(codes[:, i]), part.column("id"), part.column("embedding")], names=["pass", "size", "code", "id", "embedding"])

    coded = map_batches(classes.select("id", "embedding"), code, f"struct<{_ROW}>")
    ordered = coded.repartitionByRange("pass", "size", "code").sortWithinPartitions("pass", "size", "code")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, seen = None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            if seen < window:
                yield end_rows(batch.slice(0, window - seen))
            seen += batch.num_rows
            whole = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks().to_batches()[0]
            held = whole.slice(max(0, whole.num_rows - window))
            numbers, sizes, ids = (whole.column(c).to_numpy() for c in ("pass", "size", "id"))
            cuts = _runs(numbers, sizes)
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                units = _matrix(whole.column("embedding").slice(a, b - a))
                label, pairs = np.arange(b - a), []
                for s in range(1, min(window, b - a - 1) + 1):
                    hit = np.flatnonzero(np.einsum("ij,ij->i", units[:-s], units[s:]) >= least)
                    pairs.append(np.stack([hit, hit + s]))
                if not pairs:
                    continue
                left, right = np.concatenate(pairs, axis=1)
                while len(left):  # each row ends with the first row that links lead to
                    low = np.minimum(label[left], label[right])
                    before = label.copy()
                    np.minimum.at(label, left, low)
                    np.minimum.at(label, right, low)
                    label = label[label]
                    if (label == before).all():
                        break
                moved = np.flatnonzero(label != np.arange(b - a))
                links = [pa.array(ids[a + moved]), pa.array(ids[a + label[moved]])]
                yield pa.RecordBatch.from_arrays([*links, pa.nulls(len(moved), whole.to_struct_array().type)], names=["a", "b", "end"])
        if seen > window:
            yield end_rows(held.slice(max(0, held.num_rows - (seen - window))))

    def end_rows(rows: pa.RecordBatch) -> pa.RecordBatch:
        none = pa.nulls(rows.num_rows, pa.int64())
        return pa.RecordBatch.from_arrays([none, none, rows.to_struct_array()], names=["a", "b", "end"])

    # Every sorted range is read by one task, which also returns the first and last rows
    # of the range; those are compared again, beside the rows of the ranges around them.
    kind = f"a long, b long, end struct<{_ROW}>"
    found = staged(map_batches(ordered, compare, kind), "neighbours")
    ends = found.filter("end IS NOT NULL").select("end.*").repartition("pass").sortWithinPartitions("pass", "size", "code")
    return found.union(map_batches(ends, compare, kind)).filter("end IS NULL").select("a", "b")


def _counted_apart(outer: DataFrame, members: DataFrame, least: float) -> DataFrame:
    """(id, links): copies of linked members outside the dense part, and for outer members of all linked ones."""
    sizes = members.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"), F.ceil(F.count_if("outer") / BLOCK).cast("int").alias("outer_blocks"))
    sizes = sizes.filter("outer_blocks > 0")
    of = lambda blocks: F.pmod(F.xxhash64("id"), F.col(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))
    rows = members.join(sizes, "component").withColumn("y", of("blocks")).withColumn("x", every("outer_blocks")).withColumn("asks", F.lit(False))
    asking = outer.join(sizes, "component").withColumn("x", of("outer_blocks")).withColumn("y", every("blocks")).withColumn("asks", F.lit(True))
    cells = rows.unionByName(asking).select("component", "x", "y", "asks", "outer", "id", "copies", "embedding")
    cells = cells.repartition("component", "x", "y").sortWithinPartitions("component", "x", "y")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in _and_end(batches):
            tables = [b for b in (held, batch) if b is not None]
            if not tables:
                continue
            whole = pa.Table.from_batches(tables).combine_chunks().to_batches()
            if not whole:
                continue
            whole = whole[0]
            cuts = _runs(*(whole.column(c).to_numpy() for c in ("component", "x", "y")))
            last = cuts[-1] if batch is None else cuts[-2]
            held = whole.slice(last)
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                if a >= last:
                    break
                part = whole.slice(a, b - a)
                asks, outside = (part.column(c).to_numpy(zero_copy_only=False) for c in ("asks", "outer"))
                ids, copies = part.column("id").to_numpy(), part.column("copies").to_numpy()
                units = _matrix(part.column("embedding"))
                near = units[asks] @ units[~asks].T >= least
                near &= ids[asks][:, None] != ids[~asks]
                links = np.concatenate([near @ copies[~asks], (copies[asks] @ near)[~outside[~asks]]])
                owners = np.concatenate([ids[asks], ids[~asks][~outside[~asks]]])
                yield pa.RecordBatch.from_arrays([pa.array(owners), pa.array(links.astype(np.int64))], names=["id", "links"])

    return map_batches(cells, run, "id long, links long").groupBy("id").agg(F.sum("links").alias("links"))


def _and_end(batches: Iterator) -> Iterator:
    yield from batches
    yield None


def link_counts(classes: DataFrame, joined: DataFrame, least: float = LINKED_FROM) -> DataFrame:
    """(id, component, links) of every class in a component; ``links`` counts the vectors of linked classes."""
    members = staged(classes.join(joined, "id"), "members")
    width = members.agg(F.max(F.size("embedding"))).first()[0] or 0
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))
    means = members.withColumn("norm", norm).groupBy("component").agg(F.array(*[F.sum(F.get("embedding", F.lit(i)) / F.col("norm")) for i in range(width)]).alias("mean"))
    dot = lambda a, b: F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")), F.lit(0.0), lambda s, x: s + x)
    cosine = dot("embedding", "mean") / F.sqrt(dot("embedding", "embedding") * dot("mean", "mean"))
    half = float(np.sqrt((1 + least) / 2)) + 1e-9
    members = staged(members.join(means, "component").withColumn("outer", cosine < half).drop("mean"), "members")
    dense = members.filter("NOT outer").groupBy("component").agg(F.sum("copies").alias("dense"))
    apart = _counted_apart(members.filter("outer"), members, least)
    own = F.when(F.col("outer"), 0).otherwise(F.col("dense") - F.col("copies"))
    found = members.join(dense, "component", "left").join(apart, "id", "left")
    return found.select("id", "component", (own + F.coalesce("links", F.lit(0))).alias("links"))


def near_duplicates(vectors: DataFrame, least: float = LINKED_FROM) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every row of (vec_id, embedding)."""
    usable = F.exists("embedding", lambda x: x != 0) & ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    key = F.when(F.coalesce(usable, F.lit(False)), F.struct(F.xxhash64("embedding").alias("x"), F.xxhash64(F.lit(1), "embedding").alias("y")))
    rows = vectors.select("vec_id", "embedding", key.alias("key"))
    classes = rows.filter("key IS NOT NULL AND vec_id IS NOT NULL").groupBy("key")
    classes = staged(classes.agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("embedding").alias("embedding")), "vector-classes")
    joined = staged(components(neighbour_links(classes, least)), "components")
    # The smallest id of a component reaches the others but is no row of ``joined``.
    joined = joined.union(joined.select(F.col("component").alias("id"), "component").distinct())
    counts = link_counts(classes.select("id", "copies", "embedding"), joined, least)
    named = classes.select("key", "id", "copies").join(counts, "id", "left")
    found = rows.select("vec_id", "key").join(named, "key", "left")
    component = F.coalesce("component", "id", "vec_id")
    return found.select(
        "vec_id",
        F.coalesce(F.coalesce("links", F.lit(0)) + F.col("copies") - 1, F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"),
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate links and components of all stored embeddings."""
    return near_duplicates(spark.read.parquet(table_path(data_dir, "embeddings")))
