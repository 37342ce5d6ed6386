"""Short codes for vectors: each consecutive part is replaced by the nearest entry of that part's codebook.

The codebooks are learned by Lloyd's steps over resident members.  The parts of
all vectors are dealt by (position, entry, salt), so each task owns the members
of a few entries and sums them where they lie.  After an update only the parts
whose nearest entry changed go through a shuffle to their new owners; all others
stay in the files that their owner wrote.  The salt splits an entry that draws a
large share of all vectors.  Codebooks hold ``ENTRIES`` vectors in all, whatever
the row count, so each task gets a copy.

Components are whole numbers, ``floor(256 * x)``, so sums and distances are exact.

Defined results: vectors that are null or empty, or hold null or non-finite numbers,
are dropped, as are those whose length differs from that of the first usable one or
is no multiple of ``PARTS``.  Components beyond 2**27 count as 2**27, so that sums fit.
Rows that repeat a ``vec_id`` are coded each by itself; those without one come last.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.components import staged
from ridelake.llm.texts import map_batches
from ridelake.session import table_path

PARTS = 16
ENTRIES = 64
ROUNDS = 2
RESIDENTS = 250_000  # parts of one position that share a salt
SCALE = 256
LARGEST = 1 << 27

_MEMBER = "position int, entry int, salt int, part array<int>"


def _components(column: pa.Array, width: int) -> np.ndarray:
    """Whole-number components of a batch of vectors, cut into parts: (rows, PARTS, width)."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    whole = np.clip(np.floor(values * SCALE), -LARGEST, LARGEST).astype(np.int64)
    return whole.reshape(len(column), PARTS, width)


def _nearest(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of and squared distance to the nearest entry of ``book``, the first of equally near ones."""
    far = np.zeros((len(parts), len(book)), np.int64)
    for i in range(book.shape[1]):
        far += (parts[:, i, None] - book[None, :, i]) ** 2
    at = far.argmin(axis=1)
    return at, far[np.arange(len(parts)), at]


def _members(position: np.ndarray, entry: np.ndarray, salt: np.ndarray, parts: np.ndarray, **more: np.ndarray) -> pa.RecordBatch:
    offsets = pa.array(np.arange(len(parts) + 1, dtype=np.int32) * parts.shape[1])
    lists = pa.ListArray.from_arrays(offsets, pa.array(parts.reshape(-1).astype(np.int32)))
    columns = {"position": position, "entry": entry, "salt": salt}
    arrays = [pa.array(c.astype(np.int32)) for c in columns.values()] + [lists] + [pa.array(c.astype(np.int32)) for c in more.values()]
    return pa.RecordBatch.from_arrays(arrays, names=[*columns, "part", *more])


def _read(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    parts = batch.column("part").flatten().to_numpy().astype(np.int64).reshape(batch.num_rows, -1)
    return batch.column("position").to_numpy(), batch.column("entry").to_numpy(), parts


def _first_members(vectors: DataFrame, books: np.ndarray, salts: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts, salt = _components(batch.column("embedding"), books.shape[2]), batch.column("salt").to_numpy()
            for p in range(PARTS):
                entry, _ = _nearest(parts[:, p], books[p])
                yield _members(np.full(len(salt), p), entry, salt, parts[:, p])

    salted = vectors.select("embedding", F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(salts)).cast("int").alias("salt"))
    return map_batches(salted, run, _MEMBER)


def _updated(members: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry becomes the mean of its members, rounded down; an entry without members stays."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((books.shape[0] * books.shape[1], books.shape[2] + 1), np.int64)
        for batch in batches:
            position, entry, parts = _read(batch)
            np.add.at(sums, position * books.shape[1] + entry, np.column_stack([parts, np.ones(len(parts), np.int64)]))
        owned = np.flatnonzero(sums[:, -1])
        place = np.tile(np.arange(sums.shape[1]), len(owned))
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(owned, sums.shape[1])), pa.array(place), pa.array(sums[owned].reshape(-1))], names=["owned", "place", "total"])

    found = members.mapInArrow(run, "owned long, place long, total long").groupBy("owned", "place").agg(F.sum("total"))
    sums = np.zeros((books.shape[0] * books.shape[1], books.shape[2] + 1), np.int64)
    for owned, place, total in found.collect():  # as many numbers as the codebooks have
        sums[owned, place] = total
    means = sums[:, :-1] // np.maximum(sums[:, -1:], 1)
    return np.where(sums[:, -1:] > 0, means, books.reshape(means.shape)).reshape(books.shape)


def _with_next(members: DataFrame, books: np.ndarray) -> DataFrame:
    """Adds the nearest entry under new codebooks; every member stays where it is."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            position, entry, parts = _read(batch)
            nearest = np.zeros(len(entry), np.int64)
            for p in np.unique(position):
                nearest[position == p] = _nearest(parts[position == p], books[p])[0]
            yield _members(position, entry, batch.column("salt").to_numpy(), parts, next=nearest)

    return map_batches(members, run, f"{_MEMBER}, next int")


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Rows whose vector holds nothing but finite numbers."""
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.filter(F.col("embedding").isNotNull() & ~odd & (F.size("embedding") > 0))


def learned(vectors: DataFrame, rounds: int = ROUNDS) -> np.ndarray | None:
    """Codebooks (PARTS, entries, width) of usable (vec_id, embedding) rows; None where there is no vector to cut.

    They start as the parts of the ``ENTRIES`` vectors with the smallest ids.
    """
    by_id = [F.col("vec_id").asc_nulls_last(), F.col("embedding")]
    first = vectors.orderBy(*by_id).limit(1).first()
    size = len(first["embedding"]) if first else 0
    if not size or size % PARTS:
        return None
    vectors = vectors.filter(F.size("embedding") == size)
    start = [r["embedding"] for r in vectors.orderBy(*by_id).limit(ENTRIES).collect()]
    books = _components(pa.array(start, pa.list_(pa.float64())), size // PARTS).transpose(1, 0, 2).copy()
    salts = -(-vectors.count() // RESIDENTS)
    owners = ["position", "entry", "salt"]
    members = staged(_first_members(vectors, books, salts).repartition(*owners), "members")
    for left in reversed(range(rounds)):
        books = _updated(members, books)
        if left:
            told = staged(_with_next(members, books), "members")
            moving = told.filter("next != entry").select("position", F.col("next").alias("entry"), "salt", "part")
            members = told.filter("next = entry").drop("next").union(staged(moving.repartition(*owners), "moved-members"))
    return books


def coded(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """``vec_id``, ``label``, ``code`` (two hex digits per part) and ``error``, the summed squared distances."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = _components(batch.column("embedding"), books.shape[2])
            found = [_nearest(parts[:, p], books[p]) for p in range(PARTS)]
            codes = np.stack([at for at, _ in found], axis=1).astype(np.uint8)
            errors = sum(far for _, far in found)
            columns = [batch.column("vec_id"), batch.column("label"), pa.array([c.tobytes().hex() for c in codes], pa.string()), pa.array(errors, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "label", "code", "error"])

    rows = vectors.filter(F.size("embedding") == PARTS * books.shape[2]).select("vec_id", "label", "embedding")
    label = vectors.schema["label"].dataType.simpleString()
    return map_batches(rows, run, f"vec_id long, label {label}, code string, error long")


def compressed(vectors: DataFrame) -> DataFrame:
    """Codes of all usable rows of (vec_id, embedding, label), their errors, and a digest of the codebooks."""
    usable = usable_vectors(vectors.select(F.col("vec_id").cast("long"), "embedding", "label"))
    books = learned(usable.select("vec_id", "embedding"))
    if books is None:
        return usable.filter("false").select("vec_id", F.lit("").alias("code"), F.lit(0).cast("long").alias("error"), F.lit(0).cast("long").alias("label_error"), F.lit("").alias("codebooks_sha256"))
    digest = hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()
    rows = staged(coded(usable, books), "codes")
    by_label = rows.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    found = rows.join(by_label, F.col("label").eqNullSafe(F.col("of")))
    return found.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all stored embeddings."""
    return compressed(spark.read.parquet(table_path(data_dir, "embeddings")))
