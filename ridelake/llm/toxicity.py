"""Toxicity scoring with subword-bag embeddings averaged into a linear softmax.

A text is read as lower-cased letters with everything else as space.  Every
character n-gram of a word has an embedding; the embeddings of a passage are
averaged and a linear softmax tells toxic from clean.  Embeddings and softmax
are trained together, so a misspelt or inflected word that was never seen still
scores by the n-grams it shares with known ones.  A few insults in a very long
text would vanish in one average, so a document scores as its worst passage,
and training follows the same rule.

Defined results: a null or empty text scores as an empty passage (clean);
repeated rows score alike; every row of the input has one row in the result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from ridelake.llm.texts import fold, sample_rows, text_bytes, with_text_columns, within_bytes
from ridelake.session import table_path

PASSAGE = 48  # byte positions averaged together
STEP = 8  # distance between passages
GRAMS = (3, 4, 5, 6)
BUCKET_BITS = 18
SIZE = 8  # embedding width
SAMPLE_TOXIC, SAMPLE_CLEAN = 1500, 2500  # most labelled texts used for training
SAMPLE_BYTES = 8 << 20  # text of one label used for training, shorter texts first
TOXIC_FROM = 0.7

_LETTERS = np.full(256, 32, dtype=np.uint8)
_LETTERS[128:] = np.arange(128, 256)
_LETTERS[ord("a") : ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
_LETTERS[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)


def subwords(texts: list[bytes]) -> tuple[list[np.ndarray], np.ndarray]:
    """N-gram buckets at every byte position, and the first passage of each text.

    Texts lie one after another with a passage of spaces before each, so no
    passage sees two texts.  Bucket 0 stands for "no n-gram of one word here".
    """
    gap = b" " * PASSAGE
    joined = gap + gap.join(texts) + gap
    joined += b" " * (-len(joined) % STEP + max(GRAMS) + PASSAGE)
    chars = _LETTERS[np.frombuffer(joined, dtype=np.uint8)]
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    begins = np.concatenate(([0], np.cumsum(lengths + PASSAGE)))
    n = len(joined) - max(GRAMS) - (len(joined) - max(GRAMS)) % STEP
    wide = chars.astype(np.uint32)
    code, inside, found = wide[:n].copy(), np.ones(n, dtype=bool), []
    for k in range(1, max(GRAMS)):
        code *= np.uint32(0x01000193)
        code += wide[k : n + k]
        if k > 1:
            inside &= chars[k - 1 : n + k - 1] != 32
        if k + 1 in GRAMS:
            bucket = (code * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)
            found.append(bucket * inside)
    return found, -(-begins // STEP)


def passage_scores(found: list[np.ndarray], weight: np.ndarray) -> np.ndarray:
    """Mean subword weight of the passage that starts at every ``STEP``-th position."""
    total = weight[found[0]]
    for bucket in found[1:]:
        total += weight[bucket]
    blocks = total.reshape(-1, STEP).sum(axis=1)
    blocks = np.concatenate((blocks, np.zeros(PASSAGE // STEP, blocks.dtype)))
    sums = sum(blocks[i : len(blocks) - PASSAGE // STEP + i] for i in range(PASSAGE // STEP))
    return sums / (PASSAGE * len(GRAMS))


@dataclass
class ToxicityModel:
    """Per bucket, the softmax margin of its embedding; and the margin of an empty passage."""

    weight: np.ndarray
    bias: float

    def scores(self, texts: list[bytes]) -> np.ndarray:
        if not texts:
            return np.zeros(0)
        found, begins = subwords(texts)
        worst = np.maximum.reduceat(passage_scores(found, self.weight), begins[:-1])
        return 1 / (1 + np.exp(-(worst.astype(np.float64) + self.bias)))


class _Adam:
    def __init__(self, value: np.ndarray, rate: float):
        self.value, self.rate, self.n = value, rate, 0
        self.first, self.second = np.zeros_like(value), np.zeros_like(value)

    def step(self, gradient: np.ndarray) -> None:
        self.n += 1
        self.first += 0.1 * (gradient - self.first)
        self.second += 0.01 * (gradient * gradient - self.second)
        scale = self.rate * np.sqrt(1 - 0.99**self.n) / (1 - 0.9**self.n)
        self.value -= scale * self.first / (np.sqrt(self.second) + 1e-7)


def _log_odds(found: list[np.ndarray], begins: np.ndarray, toxic: np.ndarray, held: np.ndarray) -> np.ndarray:
    """How much more often toxic texts hold each n-gram; rare n-grams stay near 0."""
    owner = np.full(len(found[0]), -1, dtype=np.int8)
    kinds = np.repeat(np.where(held, -1, toxic).astype(np.int8), np.diff(begins) * STEP)[: len(owner)]
    owner[: len(kinds)] = kinds
    counts = np.zeros((2, 1 << BUCKET_BITS))
    for bucket in found:
        for kind in (0, 1):
            counts[kind] += np.bincount(bucket[owner == kind], minlength=1 << BUCKET_BITS)
    counts[:, 0] = 0
    even = counts.sum() / counts.sum(axis=1)
    odds = np.log(counts[1] * even[1] + 6) - np.log(counts[0] * even[0] + 6)
    odds[0] = 0
    return odds


def train(texts: list[bytes], toxic: np.ndarray, rounds: int = 5, steps: int = 6, seed: int = 1) -> ToxicityModel:
    """Learns from labelled texts: every round takes each text's worst passage and trains on those.

    Every fifth text of a label stays out and sets where the scores' threshold lies.

    The embeddings start along the softmax direction, as far as their n-gram
    prefers toxic texts, so that the first round already looks at telling
    passages.  Without texts of both labels nothing can be learned, and every
    text scores 0.
    """
    toxic = np.asarray(toxic, dtype=bool)
    if not toxic.any() or toxic.all():
        return ToxicityModel(np.zeros(1 << BUCKET_BITS, np.float32), -50.0)
    rng = np.random.default_rng(seed)
    found, begins = subwords(texts)
    held = np.zeros(len(toxic), dtype=bool)
    for rows in (np.flatnonzero(toxic), np.flatnonzero(~toxic)):
        held[rows[1::5]] = len(rows) > 4
    label = toxic[~held]
    axis = rng.normal(size=SIZE)
    axis /= np.linalg.norm(axis)
    start = np.outer(_log_odds(found, begins, toxic, held), axis) + rng.normal(0, 0.02, (1 << BUCKET_BITS, SIZE))
    table = _Adam(start.astype(np.float32), 0.05)
    table.value[0] = 0
    softmax = _Adam(np.outer(axis, [-10, 10]).astype(np.float32), 0.1)
    bias = _Adam(np.array([2, -2], np.float32), 0.1)
    for _ in range(rounds):
        margin = table.value @ (softmax.value[:, 1] - softmax.value[:, 0])
        score = passage_scores(found, margin)
        chosen = np.array([a + score[a:b].argmax() for a, b in zip(begins[:-1], begins[1:], strict=True)])[~held]
        at = np.minimum(chosen[:, None] * STEP + np.arange(PASSAGE), len(found[0]) - 1)
        used, local = np.unique(np.concatenate([f[at] for f in found], axis=1), return_inverse=True)
        local = local.reshape(len(chosen), -1)
        rows = np.where(label, 0.5 / label.sum(), 0.5 / (~label).sum()).astype(np.float32)
        for _ in range(steps):
            mean = table.value[used][local].mean(axis=1)
            logits = mean @ softmax.value + bias.value
            p = np.exp(logits - logits.max(axis=1, keepdims=True))
            p /= p.sum(axis=1, keepdims=True)
            p[np.arange(len(label)), label.astype(int)] -= 1
            p *= rows[:, None]
            back = (p @ softmax.value.T) / local.shape[1]
            gradient = np.zeros_like(table.value)
            for d in range(SIZE):
                gradient[used, d] = np.bincount(local.ravel(), np.repeat(back[:, d], local.shape[1]), len(used))
            gradient[0] = 0
            softmax.step(mean.T @ p)
            bias.step(p.sum(axis=0))
            table.step(gradient)
    margin = table.value @ (softmax.value[:, 1] - softmax.value[:, 0])
    model = ToxicityModel(margin.astype(np.float32), float(bias.value[1] - bias.value[0]))
    worst = np.maximum.reduceat(passage_scores(found, model.weight), begins[:-1])
    judges = held if toxic[held].any() and not toxic[held].all() else ~held
    return _calibrated(model, worst[judges], toxic[judges])


def _calibrated(model: ToxicityModel, worst: np.ndarray, toxic: np.ndarray) -> ToxicityModel:
    """Puts ``TOXIC_FROM`` just above the worst passages of clean texts that were kept out of training."""
    low, high = np.quantile(worst[~toxic], 0.998), np.quantile(worst[toxic], 0.2)
    scale = 6 / max(high - low, 0.5)
    edge = low + max(high - low, 0.5) / 4
    return ToxicityModel((model.weight * scale).astype(np.float32), float(np.log(TOXIC_FROM / (1 - TOXIC_FROM)) - scale * edge))


def labelled_texts(documents: DataFrame, labels: DataFrame, toxic: int, most: int) -> DataFrame:
    """Texts of at most ``most`` labelled documents; the few chosen ids are broadcast, so no text is shuffled."""
    ids = sample_rows(labels.filter(F.col("toxic") == toxic).select("doc_id").distinct(), "doc_id", most)
    texts = documents.select("doc_id", "text").filter(F.col("text").isNotNull())
    chosen = texts.join(F.broadcast(ids), "doc_id").select("text", F.lit(toxic).alias("toxic"))
    return within_bytes(chosen, SAMPLE_BYTES, "toxic")


def fit(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Trains on a bounded sample of the labelled documents (``SAMPLE_TOXIC`` and ``SAMPLE_CLEAN`` texts)."""
    rows = labelled_texts(documents, labels, 1, SAMPLE_TOXIC).unionByName(
        labelled_texts(documents, labels, 0, SAMPLE_CLEAN)
    )
    sample = rows.toPandas().sort_values(["toxic", "text"])
    return train([t.encode() for t in sample["text"]], sample["toxic"].to_numpy() == 1)


def score_texts(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Replaces the column ``text`` by ``score``; the other columns pass through."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def make():
        return lambda texts: [shared.value.scores(text_bytes(texts))]

    return with_text_columns(documents, "text", [StructField("score", DoubleType())], make)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, with a third of the documents held out of training."""
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    model = fit(documents, labels.filter(fold(F.col("doc_id"), 3) != 1))
    scored = score_texts(documents.select("doc_id", "text"), model)
    return scored.select(
        "doc_id",
        (fold(F.col("doc_id"), 3) == 1).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
    )
