"""Quality scoring by co-training a text view and a metadata view.

The text view sees only the text: its words and word pairs as shares of hashed
slots, how much these repeat, shares of character classes and word length.  The
metadata view sees only source, language and
length.  Each is a logistic classifier.  Over several rounds each view labels
the unlabelled documents it is sure of, and the other view learns from them.
Both views are then calibrated on labelled documents kept out of training and
combined into one probability, where a view that tells nothing gets no say.

Defined results: a null text is an empty one; null metadata is a value of its
own; without labels of both kinds every document scores 1 and is kept.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from ridelake.llm.texts import map_batches, sample_rows, slices, text_bytes, whole_rows, within_bytes
from ridelake.session import table_path

SAMPLE_LABELLED, SAMPLE_UNLABELLED = 4000, 4000  # most documents used for training
SAMPLE_LEAST = 300  # labelled documents of each kind among them, where there are as many
SAMPLE_BYTES = 16 << 20  # text of good, of junk and of other documents used for training, shorter texts first
TEXTS_AT_ONCE = 64
SURE = 0.95  # probability from which a view labels a document for the other one
KEEP_FROM = 0.5
META_SLOTS = 64
WORD_SLOTS = 256  # for words, and as many for word pairs
SLOT_SCALE = 0.01  # keeps slots that few texts use from outweighing what all texts have

_CLASSES = np.full(256, 7, dtype=np.uint8)  # 7: other marks
for _i, _chars in enumerate((b" \t\r\v\f", b"\n", bytes(range(97, 123)), bytes(range(65, 91)), b"0123456789", b".,;:'\"()-?", bytes(range(128, 256)))):
    _CLASSES[list(_chars)] = _i
_N_CLASSES = 8


def _slot_shares(codes: np.ndarray, owner: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Scaled roots of the share of each text's codes in every slot, and the root of the chance that two of its codes share one."""
    mixed = (codes ^ (codes >> np.uint32(16))) * np.uint32(0x9E3779B1)
    slot = (mixed >> np.uint32(16)) % WORD_SLOTS
    counts = np.bincount(owner * WORD_SLOTS + slot, minlength=texts * WORD_SLOTS).reshape(texts, WORD_SLOTS)
    total = counts.sum(axis=1)
    alike = np.einsum("ij,ij->i", counts, counts) - total
    return SLOT_SCALE * np.sqrt(counts / np.maximum(total, 1)[:, None]), np.sqrt(alike / np.maximum(total * (total - 1), 1))


def text_features(texts: list[bytes]) -> np.ndarray:
    """One row per text: shares of words and word pairs by hash, how likely two of them are
    equal, character class shares, share of words equal to the word before, word length."""
    joined = b"\n".join(texts) + b"\n"
    raw = np.frombuffer(joined, np.uint8)
    begins = np.concatenate(([0], np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)))
    kinds = _CLASSES[raw]
    shares = np.stack([np.add.reduceat(kinds == k, begins[:-1], dtype=np.int64) for k in range(_N_CLASSES)], axis=1)
    shares[:, 1] -= 1  # the line end put behind each text
    # Words: runs of anything but white space, each with a hash of its bytes.
    word = np.concatenate(([False], kinds > 1))
    starts = np.flatnonzero(word[1:] & ~word[:-1])
    again, codes = np.zeros(len(starts), bool), np.zeros(0, np.uint32)
    if len(starts):
        at = np.arange(len(raw), dtype=np.uint32)
        begun = np.zeros(len(raw), np.uint32)
        begun[starts] = starts
        place = at - np.maximum.accumulate(begun)
        mixed = (raw + np.uint32(1)) * (place * np.uint32(2) + np.uint32(1)) * np.uint32(0x9E3779B1)
        mixed ^= mixed >> np.uint32(15)
        codes = np.add.reduceat(mixed * word[1:], starts, dtype=np.uint32)
        again[1:] = codes[1:] == codes[:-1]
    first = np.searchsorted(starts, begins)
    again[first[first < len(again)]] = False  # a text's first word follows none
    repeats = np.concatenate(([0], np.cumsum(again)))
    words = np.diff(first)
    size = np.maximum(np.diff(begins) - 1, 1)
    pairs = codes * np.uint32(0x85EBCA6B)
    pairs[1:] += codes[:-1]
    paired = np.ones(len(starts), bool)
    paired[first[first < len(again)]] = False
    owner = np.repeat(np.arange(len(texts)), words)
    return np.column_stack([
        *_slot_shares(codes, owner, len(texts)),
        *_slot_shares(pairs[paired], owner[paired], len(texts)),
        np.sqrt(np.maximum(shares, 0) / size[:, None]),
        (repeats[first[1:]] - repeats[first[:-1]]) / np.maximum(words, 1),
        np.log1p(size / np.maximum(words, 1)),
    ])


def meta_features(source: list, lang: list, n_chars: list) -> np.ndarray:
    """One row per document: its source and language as hashed flags, its length as a size class."""
    out = np.zeros((len(source), 2 * META_SLOTS + 24))
    for i, (s, x, n) in enumerate(zip(source, lang, n_chars, strict=True)):
        out[i, zlib.crc32(repr(s).encode()) % META_SLOTS] = 1
        out[i, META_SLOTS + zlib.crc32(repr(x).encode()) % META_SLOTS] = 1
        out[i, 2 * META_SLOTS + (0 if n is None else min(23, 1 + int(max(n, 0)).bit_length()))] = 1
    return out


class _Logistic:
    """Logistic regression by Newton's method, with both labels weighing alike."""

    def __init__(self, x: np.ndarray, y: np.ndarray, ridge: float = 1e-3, even: bool = True):
        self.mean, self.scale = x.mean(axis=0), x.std(axis=0) + 1e-3
        z = self._design(x)
        weight = np.where(y > 0.5, 0.5 / max(y.sum(), 1), 0.5 / max((1 - y).sum(), 1)) if even else np.full(len(y), 1 / len(y))
        self.w = np.zeros(z.shape[1])
        for _ in range(12):
            p = 1 / (1 + np.exp(-np.clip(z @ self.w, -30, 30)))
            curve = z.T @ (z * (weight * p * (1 - p))[:, None]) + ridge * np.eye(len(self.w))
            self.w -= np.linalg.solve(curve, z.T @ (weight * (p - y)) + ridge * self.w)

    def _design(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.ones(len(x)), (x - self.mean) / self.scale])

    def logit(self, x: np.ndarray) -> np.ndarray:
        return np.clip(self._design(x) @ self.w, -30, 30)


@dataclass
class QualityModel:
    text: _Logistic | None = None
    meta: _Logistic | None = None
    both: _Logistic | None = None

    def scores(self, text: np.ndarray, meta: np.ndarray) -> np.ndarray:
        if self.both is None:
            return np.ones(len(text))
        views = np.column_stack([self.text.logit(text), self.meta.logit(meta)])
        return 1 / (1 + np.exp(-self.both.logit(views)))


def co_train(text: np.ndarray, meta: np.ndarray, label: np.ndarray, rounds: int = 4) -> QualityModel:
    """``label`` is 1 (good), 0 (junk) or -1 (unknown).  A quarter of the known labels only calibrates."""
    judge = np.concatenate([np.flatnonzero(label == kind)[::4] for kind in (0, 1)])
    taught = np.setdiff1d(np.flatnonzero(label >= 0), judge)
    if any(len(set(label[rows])) < 2 for rows in (judge, taught)):
        return QualityModel()
    views = {"text": text, "meta": meta}
    labels = {k: np.where(np.isin(np.arange(len(label)), taught), label, -1) for k in views}
    models: dict[str, _Logistic] = {}
    for _ in range(rounds):
        sure = {}
        for k, x in views.items():
            rows = labels[k] >= 0
            models[k] = _Logistic(x[rows], labels[k][rows].astype(float))
            scale = _Logistic(models[k].logit(x[judge])[:, None], label[judge].astype(float), even=False)
            p = 1 / (1 + np.exp(-scale.logit(models[k].logit(x)[:, None])))
            # A view is sure only where it beats what is known without looking.
            base = label[judge].mean()
            sure[k] = np.where(p > max(SURE, (1 + base) / 2), 1, np.where(p < min(1 - SURE, base / 2), 0, -1))
        for k, other in (("text", "meta"), ("meta", "text")):
            # Where both are sure and disagree, neither learns from the other.
            agreed = np.where(sure[k] == 1 - sure[other], -1, sure[other])
            labels[k] = np.where(label >= 0, labels[k], agreed)
    joint = np.column_stack([models["text"].logit(text[judge]), models["meta"].logit(meta[judge])])
    return QualityModel(models["text"], models["meta"], _Logistic(joint, label[judge].astype(float)))


def fit(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Trains on a bounded sample of labelled and of other documents; only their ids are broadcast."""
    known = labels.filter(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    # The same documents come first in each sample, so a rare kind is only topped up.
    chosen = sample_rows(known, "doc_id", SAMPLE_LABELLED)
    for kind in (0, 1):
        chosen = chosen.union(sample_rows(known.filter(F.col("quality") == kind), "doc_id", SAMPLE_LEAST))
    chosen = chosen.distinct()
    columns = ["doc_id", "text", "source", "lang", "n_chars"]
    texts = documents.select(*columns).filter(F.col("text").isNotNull())
    taught = texts.join(F.broadcast(chosen), "doc_id")
    others = sample_rows(documents.select("doc_id").distinct(), "doc_id", SAMPLE_UNLABELLED)
    others = others.join(F.broadcast(chosen), "doc_id", "left_anti")
    pool = texts.join(F.broadcast(others), "doc_id").withColumn("quality", F.lit(-1))
    sample = within_bytes(taught.unionByName(pool), SAMPLE_BYTES, "quality").toArrow().sort_by([("doc_id", "ascending"), ("text", "ascending")])
    if not len(sample):
        return QualityModel()
    # Few texts at a time: their features take far less memory than what computing them does.
    text = np.concatenate([text_features(text_bytes(sample["text"].slice(i, TEXTS_AT_ONCE))) for i in range(0, len(sample), TEXTS_AT_ONCE)])
    meta = meta_features(*(sample[c].to_pylist() for c in ("source", "lang", "n_chars")))
    return co_train(text, meta, sample["quality"].to_numpy())


def with_quality(documents: DataFrame, model: QualityModel, source: Column, lang: Column, n_chars: Column) -> DataFrame:
    """Replaces the column ``text`` by ``score``; the other columns pass through."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    seen = F.struct(F.col("text").alias("text"), source.alias("source"), lang.alias("lang"), n_chars.cast("long").alias("n_chars"))
    kept = [c for c in documents.columns if c != "text"]
    # The metadata travels beside the text as one more column and is dropped again.
    rows = documents.select(*kept, "text", seen.dropFields("text").alias("_meta"))

    def run(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                meta = part.column("_meta")
                lists = [meta.field(i).to_pylist() for i in range(3)]
                score = shared.value.scores(text_features(text_bytes(part.column("text"))), meta_features(*lists))
                yield pa.RecordBatch.from_arrays([part.column(c) for c in kept] + [pa.array(score, pa.float64())], names=[*kept, "score"])

    schema = documents.select(*kept).schema.add(StructField("score", DoubleType()))
    return map_batches(rows, run, schema)


def scored_documents(documents: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id``, ``score`` and ``keep`` of every row; other columns may have any name."""
    scored = with_quality(whole_rows(documents, "text"), model, F.col("row.source"), F.col("row.lang"), F.col("row.n_chars"))
    return scored.select("row.doc_id", "score", (F.col("score") >= KEEP_FROM).alias("keep"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, and whether to keep it."""
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    return scored_documents(documents, fit(documents, spark.read.parquet(table_path(data_dir, "labels"))))
