"""Near-duplicate groups by SimHash, with pivot distance tables.

Each text becomes one 64-bit fingerprint: the majority vote of its word
shingles' hashes.  Fingerprints that differ in few bits are linked.

* Candidates: the 64 bits are cut into blocks.  Two fingerprints that differ in
  at most ``d`` bits leave two of ``d + 2`` blocks untouched, so they meet under
  the key of those two blocks.  No link can be missed.
* Pivots: each fingerprint's Hamming distances to reference fingerprints are
  tabled first.  Two fingerprints differ at least as much as any of their table
  entries do, which discards most candidates; the others are compared in full.
* Every fingerprint only looks for fingerprints that its group has not reached
  yet.  A group of near copies thus costs one look and one link each, not all
  of its pairs.  Keys with very many fingerprints are cut into blocks that meet
  in pairs.

Defined results: a null text, like one without words, has fingerprint 0, which
links like any other; repeated rows share a group; groups are named by their
smallest id, ids that are null left aside; a group without any id has no name.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from ridelake.llm.components import components, staged
from ridelake.llm.texts import map_batches, text_bytes, with_text_columns
from ridelake.session import table_path

SHINGLE_WORDS = 3
MOST_BITS = 3
SEED = 42
PIVOTS = np.random.default_rng(64).integers(0, 2**64, 16, dtype=np.uint64)
BLOCK = 4096  # fingerprints of one key that are held together

_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def fingerprint(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's word shingles, repeats included, as a signed 64-bit number."""
    tokens = text.lower().split()
    if not tokens:
        return 0
    if len(tokens) < words:
        shingles = [b" ".join(tokens)]
    else:
        shingles = map(b" ".join, zip(*(tokens[i:] for i in range(words)), strict=False))
    n = max(1, len(tokens) - words + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), dtype=">u8", count=n)
    octets = hashes.view(np.uint8).reshape(n, 8) + np.arange(0, 2048, 256)
    votes = np.bincount(octets.ravel(), minlength=2048).reshape(8, 256) @ _BITS
    return int(np.packbits(votes.ravel() * 2 > n).view(">i8")[0])


def fingerprints(documents: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """Replaces the column ``text`` by ``fingerprint``; the other columns pass through."""

    def make():
        return lambda texts: [[fingerprint(t, words) for t in text_bytes(texts)]]

    return with_text_columns(documents, "text", [StructField("fingerprint", LongType())], make)


def _near(codes: np.ndarray, table: np.ndarray, i: np.ndarray | int, j: np.ndarray, bits: int) -> np.ndarray:
    """Which of the pairs (i, j) differ in at most ``bits`` bits: first by the pivots, then in full."""
    left = np.arange(len(j))
    at = i if isinstance(i, np.ndarray) else None
    for distances in table:
        one = distances[i] if at is None else distances[at[left]]
        left = left[np.abs(one - distances[j[left]]) <= bits]
        if not len(left):
            return left
    one = codes[i] if at is None else codes[at[left]]
    return left[np.bitwise_count(one ^ codes[j[left]]) <= bits]


def linked_rows(group: np.ndarray, codes: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all near rows of each group.  ``group`` is sorted; rows are given by position."""
    table = [np.bitwise_count(codes ^ p).astype(np.int8) for p in PIVOTS]
    cuts = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1], [True])))
    sizes = np.diff(cuts)
    found: list[tuple[np.ndarray, np.ndarray]] = []
    pairs = cuts[:-1][sizes == 2]
    if len(pairs):
        hit = pairs[_near(codes, table, pairs, pairs + 1, bits)]
        found.append((hit, hit + 1))
    for start, size in zip(cuts[:-1][sizes > 2], sizes[sizes > 2], strict=True):
        apart = np.arange(start, start + size)  # rows that no link has reached
        reached: list[int] = []
        while len(apart):
            if not reached:
                reached.append(int(apart[0]))
                apart = apart[1:]
            row = reached.pop()
            hits = _near(codes, table, row, apart, bits)
            if len(hits):
                found.append((np.full(len(hits), row), apart[hits]))
                reached.extend(apart[hits].tolist())
                apart = np.delete(apart, hits)
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(side) for side in zip(*found, strict=True))


def _block_masks(bits: int) -> list[int]:
    edges = np.linspace(0, 64, bits + 3).astype(int)
    blocks = [((1 << int(b)) - 1) ^ ((1 << int(a)) - 1) for a, b in zip(edges[:-1], edges[1:], strict=True)]
    signed = lambda m: m - (1 << 64) if m >> 63 else m
    return [signed(a | b) for a, b in combinations(blocks, 2)]


def near_links(codes: DataFrame, bits: int = MOST_BITS) -> DataFrame:
    """Links (a, b) that join all fingerprints at most ``bits`` bits apart.

    ``codes`` has one row per fingerprint: ``fingerprint`` and the ``id`` that stands for it.
    """
    keys = F.array(*[F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("key")) for i, m in enumerate(_block_masks(bits))])
    rows = codes.select("id", "fingerprint", F.explode(keys).alias("k")).select("id", "fingerprint", "k.*")
    full = rows.groupBy("mask", "key").count().filter(F.col("count") > BLOCK)
    full = full.select("mask", "key", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    part = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    meets = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda p: F.struct(F.least(p, part).alias("x"), F.greatest(p, part).alias("y")))
    alone = F.array(F.struct(F.lit(0).alias("x"), F.lit(0).alias("y")))
    rows = rows.join(full, ["mask", "key"], "left").withColumn("cell", F.explode(F.coalesce(meets, alone)))
    rows = rows.select(F.xxhash64("mask", "key", "cell").alias("group"), "id", "fingerprint")
    rows = rows.repartition("group").sortWithinPartitions("group")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in _none_last(batches):
            now = None if batch is None else [batch.column(i).to_numpy() for i in range(3)]
            if held is not None and now is not None:
                now = [np.concatenate(x) for x in zip(held, now, strict=True)]
            now = held if now is None else now
            if now is None or not len(now[0]):
                continue
            # The last group may go on in the next batch.
            cut = len(now[0]) if batch is None else int(np.searchsorted(now[0], now[0][-1]))
            held = [x[cut:] for x in now]
            group, ids, codes = (x[:cut] for x in now)
            if cut:
                i, j = linked_rows(group, codes.view(np.uint64), bits)
                yield pa.RecordBatch.from_arrays([pa.array(ids[i]), pa.array(ids[j])], names=["a", "b"])

    return map_batches(rows, run, "a long, b long")


def _none_last(batches: Iterator) -> Iterator:
    yield from batches
    yield None


def groups(documents: DataFrame, key: str = "doc_id", words: int = SHINGLE_WORDS, bits: int = MOST_BITS) -> DataFrame:
    """``key``, ``fingerprint`` (signed) and ``component_id`` of every row of ``documents``.

    Links run between fingerprints, so rows that share an id or have none are
    told apart.  ``key`` may be of any type that has an order.
    """
    prints = staged(fingerprints(documents.select(F.col(key).alias("id"), "text"), words), "fingerprints")
    codes = staged(prints.groupBy("fingerprint").agg(F.min("id").alias("id")), "fingerprint-classes")
    reached = components(near_links(codes.select(F.col("fingerprint").alias("id"), "fingerprint"), bits))
    reached = reached.select(F.col("id").alias("fingerprint"), "component")
    codes = codes.join(reached, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    least = codes.groupBy("component").agg(F.min("id").alias("component_id"))
    named = codes.join(least, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(F.col("id").alias(key), "fingerprint", "component_id")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = groups(spark.read.parquet(table_path(data_dir, "documents")))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
