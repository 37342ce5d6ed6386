"""Removes passages that an earlier document already holds, to the byte.

A byte goes if a string of ``LENGTH`` bytes covers it that also starts in a
document with a smaller id.  Equal strings are found with suffix arrays, built by
the difference-cover method: sort sampled triples, recurse on their names, merge
the remaining suffixes, then compare the first bytes of neighbours.

To build them in parallel, strings are dealt by *anchor*: the smallest hash of the
``GRAM``-byte strings inside.  Equal strings have equal anchors, and neighbouring
strings mostly share one, so they travel as one stretch of text.  Three steps:

1. Anchors travel alone, as hashes.  Only stretches whose anchor occurs in two
   documents can hold a repeated string.
2. Those stretches travel with their text.  Each bucket of anchors sorts its
   suffixes and finds the smallest document of every string.
3. The bytes found to be repeated are cut from the documents.

A passage in a third of all documents does not flood one task: each slice of
documents sends it once, for its smallest document, and settles the others itself.

Defined results: a null text is empty.  Documents that share an id are not earlier
than each other.  Those without an id come after all others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.texts import map_batches, slices, text_bytes
from ridelake.session import table_path

LENGTH = 50
GRAM = 16
BUCKET_BYTES = 16 << 20  # text of the table for each bucket of anchors
LEAST_BUCKETS = 64  # so that smaller tables keep many cores busy, too
CACHED_BYTES = 1 << 18  # text hashed at a time
SORTED_BYTES = 1 << 17  # text whose suffixes are sorted at a time; one anchor's text stays together

_LAST = (1 << 63) - 1
_WINDOW = LENGTH - GRAM + 1
_ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]

# A stretch: ``count`` strings of LENGTH bytes that start one after the other and share an
# anchor.  ``known`` says that the slice which sent it has found out what was asked.
_STRETCH = np.dtype([("anchor", "<u4"), ("bucket", "<i4"), ("doc", "<i8"), ("tie", "<i4"), ("start", "<i4"), ("count", "<i4"), ("known", "?")])
_PLACE = np.dtype([("anchor", "<u4"), ("bucket", "<i4"), ("start", "<i4"), ("count", "<i4")])
_CUT = np.dtype([("start", "<i4"), ("end", "<i4")])


# Suffix arrays


def _packed(*symbols: np.ndarray) -> np.ndarray:
    """One number for the symbols at each place, in the order of their tuples."""
    found = symbols[0]
    for more in symbols[1:]:
        base = int(more.max(initial=0)) + 1
        if (int(found.max(initial=0)) + 1) * base >= 1 << 63:
            found, _ = _ranks(found)
        found = found * base + more
    return found


def _ranks(values: np.ndarray) -> tuple[np.ndarray, int]:
    """Each value's place among the different values from 0 on, and how many there are."""
    if values.max(initial=0) <= 4 * len(values):
        there = np.zeros(int(values.max(initial=0)) + 1, np.int64)
        there[values] = 1
        places = np.cumsum(there)
        return places[values] - 1, int(places[-1])
    order = np.argsort(values)
    ranks = np.empty(len(values), np.int64)
    ranks[order] = np.cumsum(np.concatenate([[0], values[order][1:] != values[order][:-1]]))
    return ranks, int(ranks[order[-1]]) + 1


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes of ``text`` (numbers from 1 on), sorted by their first ``depth`` symbols at least."""
    n = len(text)
    padded, rank = np.concatenate([text, np.zeros(5, np.int64)]), np.zeros(n + 5, np.int64)
    first, second, rest = np.arange(1, n + 1, 3), np.arange(2, n + 2, 3), np.arange(0, n, 3)
    sampled = np.concatenate([first, second])
    names, kinds = _ranks(_packed(padded[sampled], padded[sampled + 1], padded[sampled + 2]))
    if depth <= 3 or kinds == len(names):
        order = np.argsort(names)
    else:
        joined = np.concatenate([names[: len(first)] + 1, [0], names[len(first) :] + 1])
        order = suffix_order(joined, -(-depth // 3))
        order = order[order != len(first)]
        order -= order > len(first)
    rank[sampled[order]] = np.arange(1, len(order) + 1)
    # The other suffixes are compared with those of the first kind by one symbol and the
    # sampled suffix behind it, and with those of the second kind by two symbols and the next.
    at = np.concatenate([rest, first])
    one = _packed(padded[at], rank[at + 1])
    at = np.concatenate([rest, second])
    two = _packed(padded[at], padded[at + 1], rank[at + 2])
    by_rest = np.argsort(one[: len(rest)])
    before = np.searchsorted(np.sort(one[len(rest) :]), one[by_rest]) + np.searchsorted(np.sort(two[len(rest) :]), two[by_rest])
    place = np.maximum.accumulate(before) + np.arange(len(rest))
    merged, free = np.empty(len(order) + len(rest), np.int64), np.ones(len(order) + len(rest), bool)
    merged[place], free[place] = rest[by_rest], False
    merged[free] = sampled[order]
    return merged[merged < n]


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on, as one number."""
    return np.ndarray(max(0, len(data) - 7), "<u8", np.ascontiguousarray(data), strides=(1,))


def first_holders(data: np.ndarray, sizes: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For each place of joined texts, the smallest document that holds the LENGTH bytes from there on.

    ``docs`` has the smallest document of each text.  Places whose bytes run over their text's end get the largest number.
    """
    ends = np.repeat(np.cumsum(sizes), sizes)
    order = suffix_order(_ranks(data)[0] + 1, LENGTH)
    order = order[order + LENGTH <= ends[order]]
    words, equal = _words(data), np.ones(max(0, len(order) - 1), bool)
    for i in (*range(0, LENGTH - 7, 8), LENGTH - 8):
        found = words[order + i]
        equal &= found[1:] == found[:-1]
    firsts = np.flatnonzero(np.concatenate([[True], ~equal]))[: len(order)]
    holders = np.full(len(data), _LAST)
    if len(order):
        least = np.minimum.reduceat(np.repeat(docs, sizes)[order], firsts)
        holders[order] = np.repeat(least, np.diff(np.append(firsts, len(order))))
    return holders


# Stretches


def _anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """(hash, text, start, count) of every stretch of the texts that lie in ``data`` between ``offsets``."""
    strings = len(data) - LENGTH + 1
    if strings < 1:
        return tuple(np.zeros(0, kind) for kind in (np.uint64, np.int64, np.int64, np.int64))
    words, grams = _words(data), len(data) - GRAM + 1
    least = words[:grams] * _ODD[0]
    for at, odd in zip((8, GRAM - 8), _ODD[1:], strict=True):
        least += words[at : at + grams] * odd
    least ^= least >> np.uint64(32)
    least *= _ODD[0]
    wide = 1
    while wide < _WINDOW:
        step = min(wide, _WINDOW - wide)
        least = np.minimum(least[:-step], least[step:])
        wide += step
    new = np.ones(strings + 1, bool)
    np.not_equal(least[1:], least[:-1], out=new[1:-1])
    last = np.maximum(offsets[1:] - LENGTH + 1, offsets[:-1])
    new[offsets[:-1][offsets[:-1] < strings]] = True
    new[last[last < strings]] = True
    cuts = np.flatnonzero(new)
    starts, counts = cuts[:-1], np.diff(cuts)
    text = np.searchsorted(offsets, starts, side="right") - 1
    inside = starts < last[text]
    starts, text = starts[inside], text[inside]
    return least[starts], text, starts - offsets[text], counts[inside]


def _flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data = text_bytes(texts)
    return np.frombuffer(b"".join(data), np.uint8), np.concatenate([[0], np.cumsum([len(t) for t in data], dtype=np.int64)])


def _pack(records: np.ndarray) -> bytes:
    """Records byte by byte, all first bytes first: most are equal then, which compresses well."""
    return records.view(np.uint8).reshape(len(records), -1).T.tobytes()


def _unpack(packed: bytes, kind: np.dtype) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(kind.itemsize, -1).T).view(kind)[:, 0]


def _elsewhere(records: np.ndarray, buckets: int) -> np.ndarray:
    """Buckets that spread records which need no meeting."""
    return ((records["doc"].astype(np.uint64) * _ODD[0] >> np.uint64(32)) % np.uint64(buckets)).astype(np.int32)


def _groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that brings equal keys together, and where each group starts, end included."""
    order = np.argsort(keys)
    new = np.flatnonzero(keys[order][1:] != keys[order][:-1]) + 1
    return order, np.concatenate([[0], new, [len(keys)]]) if len(keys) else np.zeros(1, np.int64)


def _by_bucket(records: np.ndarray, to: np.ndarray, texts: list[bytes] | None = None) -> Iterator[pa.RecordBatch]:
    order = np.argsort(to.astype(np.min_scalar_type(to.max(initial=0))), kind="stable")
    cuts = np.searchsorted(to[order], np.append(np.unique(to), to.max(initial=0) + 1))
    packed = [_pack(records[order[a:b]]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    columns = {"to": pa.array(to[order[cuts[:-1]]], pa.int32()), "records": pa.array(packed, pa.binary())}
    if texts is not None:
        joined = [b"".join([texts[i] for i in order[a:b]]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        columns["texts"] = pa.array([pa.compress(t, "zstd", asbytes=True) for t in joined], pa.binary())
    yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))


def _by_document(found: np.ndarray, records: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Rows (doc, tie, found): what was found for each document of ``records``."""
    order = np.lexsort((records["tie"], records["doc"]))
    doc, tie = records["doc"][order], records["tie"][order]
    firsts = np.flatnonzero(np.concatenate([np.ones(min(1, len(doc)), bool), (doc[1:] != doc[:-1]) | (tie[1:] != tie[:-1])]))
    offsets = pa.py_buffer((np.append(firsts, len(doc)) * found.dtype.itemsize).astype(np.int32))
    lists = pa.Array.from_buffers(pa.binary(), len(firsts), [None, offsets, pa.py_buffer(found[order].tobytes())])
    yield pa.RecordBatch.from_arrays([pa.array(doc[firsts]), pa.array(tie[firsts].astype(np.int64)), lists], names=["doc", "tie", "found"])


def _buckets(batches: Iterator[pa.RecordBatch], *columns: str) -> Iterator[list[tuple]]:
    """The rows of each bucket, which come one after the other."""
    rows = (row for b in batches for row in zip(*(b.column(c).to_pylist() for c in ("to", *columns)), strict=True))
    for _, group in groupby(rows, key=lambda row: row[0]):
        yield [row[1:] for row in group]


def _stretches(docs: pa.RecordBatch, buckets: int) -> np.ndarray:
    """All stretches of a batch of (doc, tie, text)."""
    hashes, text, start, count = _anchors(*_flat(docs.column("text")))
    found = np.zeros(len(text), _STRETCH)
    found["anchor"], found["bucket"] = hashes >> np.uint64(24) & np.uint64(0xFFFFFFFF), (hashes & np.uint64(0xFFFFFF)) % np.uint64(buckets)
    found["doc"], found["tie"] = docs.column("doc").to_numpy()[text], docs.column("tie").to_numpy()[text]
    found["start"], found["count"] = start, count
    return found


def anchored(docs: DataFrame, buckets: int) -> DataFrame:
    """Every stretch of (doc, tie, text), sent without its text to the bucket of its anchor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.concatenate([np.zeros(0, _STRETCH), *(_stretches(part, buckets) for part in slices(batch, "text", CACHED_BYTES))])
            if not len(found):
                continue
            order, cuts = _groups(found["anchor"])
            docs_here = found["doc"][order]
            shared = np.minimum.reduceat(docs_here, cuts[:-1]) < np.maximum.reduceat(docs_here, cuts[:-1])
            found["known"][order] = np.repeat(shared, np.diff(cuts))
            asks = ~found["known"]
            asks[order[cuts[:-1]]] = True
            yield from _by_bucket(found, np.where(asks, found["bucket"], _elsewhere(found, buckets)))

    return map_batches(docs.select("doc", "tie", "text"), run, "to int, records binary")


def shared_stretches(sent: DataFrame) -> DataFrame:
    """(doc, tie, found): the stretches of each document whose anchor another document has too."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _buckets(batches, "records"):
            records = np.concatenate([_unpack(r, _STRETCH) for r, in rows])
            order, cuts = _groups(records["anchor"])
            docs = records["doc"][order]
            shared = np.minimum.reduceat(docs, cuts[:-1]) < np.maximum.reduceat(docs, cuts[:-1])
            shared |= np.logical_or.reduceat(records["known"][order], cuts[:-1])
            records = records[order[np.repeat(shared, np.diff(cuts))]]
            places = np.zeros(len(records), _PLACE)
            for field in _PLACE.names:
                places[field] = records[field]
            yield from _by_document(places, records)

    dealt = sent.repartition("to").sortWithinPartitions("to")
    return map_batches(dealt, run, "doc long, tie long, found binary")


def with_text(docs: DataFrame, shared: DataFrame, buckets: int) -> DataFrame:
    """The shared stretches with their text, sent to the bucket of their anchor.

    Of stretches with equal text, a slice sends those of its smallest document.
    The others are known to be repeated as a whole.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                lists = part.column("found").to_pylist()
                each = [np.sort(np.frombuffer(b"".join(found), _PLACE), order="start") for found in lists]
                texts = [t[s : s + n + LENGTH - 1] for t, e in zip(text_bytes(part.column("text")), each, strict=True) for s, n in zip(e["start"].tolist(), e["count"].tolist(), strict=True)]
                places, rows = np.concatenate(each), np.repeat(np.arange(len(each)), [len(e) for e in each])
                records = np.zeros(len(places), _STRETCH)
                for field in _PLACE.names:
                    records[field] = places[field]
                records["doc"], records["tie"] = part.column("doc").to_numpy()[rows], part.column("tie").to_numpy()[rows]
                codes = pa.array(texts, pa.large_binary()).dictionary_encode().indices.to_numpy()
                least = np.full(len(codes), _LAST)
                np.minimum.at(least, codes, records["doc"])
                records["known"] = records["doc"] > least[codes]
                # Neighbouring stretches that are settled need no more than one record.
                settled, after = records["known"], records["start"] + records["count"]
                joins = settled[1:] & settled[:-1] & (rows[1:] == rows[:-1]) & (records["start"][1:] == after[:-1])
                firsts = np.flatnonzero(np.concatenate([[True], ~joins]))
                counts, records = np.add.reduceat(records["count"], firsts), records[firsts]
                records["count"] = counts
                texts = [b"" if known else texts[i] for i, known in zip(firsts.tolist(), records["known"].tolist(), strict=True)]
                yield from _by_bucket(records, np.where(records["known"], _elsewhere(records, buckets), records["bucket"]), texts)

    found = shared.groupBy("doc", "tie").agg(F.collect_list("found").alias("found"))
    return map_batches(docs.join(found, ["doc", "tie"]), run, "to int, records binary, texts binary")


def _repeated(records: np.ndarray, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(cuts, records): byte ranges that a smaller document holds, and the stretch each lies in."""
    encoded = pa.array(texts, pa.large_binary()).dictionary_encode()
    codes, distinct = encoded.indices.to_numpy(), encoded.dictionary.to_pylist()
    least = np.full(len(distinct), _LAST)
    np.minimum.at(least, codes, records["doc"])
    sizes = np.array([len(t) for t in distinct])
    holders = first_holders(np.frombuffer(b"".join(distinct), np.uint8), sizes, least)
    counts = records["count"].astype(np.int64)
    ends = np.cumsum(counts)
    own = np.repeat(np.arange(len(counts)), counts)
    nth = np.arange(len(own)) - (ends - counts)[own]
    hit = holders[(np.cumsum(sizes) - sizes)[codes][own] + nth] < records["doc"][own]
    edge = own[1:] != own[:-1]
    first = hit & np.concatenate([[True], edge | ~hit[:-1]])
    last = hit & np.concatenate([edge | ~hit[1:], [True]])
    cuts = np.zeros(int(first.sum()), _CUT)
    cuts["start"] = records["start"][own[first]] + nth[first]
    cuts["end"] = records["start"][own[last]] + nth[last] + LENGTH
    return cuts, records[own[first]]


def repeated_ranges(sent: DataFrame) -> DataFrame:
    """(doc, tie, found): the byte ranges of each document that a smaller document holds."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _buckets(batches, "records", "texts"):
            known, asked = [], []
            for packed, texts in rows:
                records = _unpack(packed, _STRETCH)
                known.append(records[records["known"]])
                records = records[~records["known"]]
                sizes = records["count"].astype(np.int64) + LENGTH - 1
                joined = pa.decompress(texts, int(sizes.sum()), "zstd", asbytes=True) if len(sizes) else b""
                ends = np.cumsum(sizes)
                asked.append((records, [joined[a:b] for a, b in zip((ends - sizes).tolist(), ends.tolist(), strict=True)]))
            records = np.concatenate(known)
            cuts = np.zeros(len(records), _CUT)
            cuts["start"], cuts["end"] = records["start"], records["start"] + records["count"] + LENGTH - 1
            yield from _by_document(cuts, records)
            records, texts = np.concatenate([r for r, _ in asked]), [t for _, more in asked for t in more]
            if not texts:
                continue
            order, groups = _groups(records["anchor"])
            sizes = np.concatenate([[0], np.cumsum(records["count"][order].astype(np.int64) + LENGTH - 1)])[groups]
            at = 0
            while at < len(groups) - 1:
                to = max(at + 1, int(np.searchsorted(sizes, sizes[at] + SORTED_BYTES, side="right")) - 1)
                part = order[groups[at] : groups[to]]
                yield from _by_document(*_repeated(records[part], [texts[i] for i in part]))
                at = to

    dealt = sent.repartition("to").sortWithinPartitions("to")
    return map_batches(dealt, run, "doc long, tie long, found binary")


# Documents


def _kept(text: bytes, found: list[bytes] | None) -> tuple[int, int, bytes]:
    """Removed bytes, removed runs and the remaining bytes of one document."""
    cuts = np.frombuffer(b"".join(found or []), _CUT)
    kept, at, removed, runs = [], 0, 0, 0
    end = -1
    for start, stop in sorted(zip(cuts["start"].tolist(), cuts["end"].tolist(), strict=True)):
        if start > end:
            runs += 1
            kept.append(text[at:start])
            removed += stop - start
            at = end = stop
        elif stop > end:
            removed += stop - end
            at = end = stop
    return removed, runs, b"".join([*kept, text[at:]])


def without_repeats(documents: DataFrame) -> DataFrame:
    """(doc_id, text, n_removed, n_spans): what is left of each document's bytes, and how much went."""
    ids = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)).alias("doc"))
    # Rows that share an id are told apart by their text.  Where none do, zeros take less space.
    shared_ids = int(not ids.groupBy("doc").count().filter("count > 1").isEmpty())
    text = F.coalesce("text", F.lit(""))
    tie = F.crc32(text).bitwiseAND(F.lit(((1 << 31) - 1) * shared_ids))
    docs = documents.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)).alias("doc"), tie.alias("tie"), text.alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(LEAST_BUCKETS, -(-size // BUCKET_BYTES))
    shared = shared_stretches(anchored(docs, buckets))
    ranges = repeated_ranges(with_text(docs, shared, buckets))
    cuts = ranges.groupBy("doc", "tie").agg(F.collect_list("found").alias("found"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                done = [_kept(t, f) for t, f in zip(text_bytes(part.column("text")), part.column("found").to_pylist(), strict=True)]
                removed, runs, kept = zip(*done, strict=True)
                columns = [part.column("doc_id"), pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "text", "n_removed", "n_spans"])

    return map_batches(docs.join(cuts, ["doc", "tie"], "left"), run, "doc_id long, text binary, n_removed long, n_spans long")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every stored document earlier ones hold already, and a digest of the rest."""
    found = without_repeats(spark.read.parquet(table_path(data_dir, "documents")))
    size = F.octet_length("text").cast("long") + F.col("n_removed")
    return found.select("doc_id", size.alias("n_bytes"), "n_removed", "n_spans", F.sha2("text", 256).alias("kept_sha256"))
