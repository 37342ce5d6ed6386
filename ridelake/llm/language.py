"""Language identification with a small bidirectional gated recurrent network over bytes.

One network reads a text's bytes forwards, another backwards, and a softmax
over both states labels every byte position.  A document's probabilities are
the mean over all its positions.  Texts are cut into stretches of ``STRETCH``
bytes that run side by side through numpy; each starts with an empty state.

Defined results: a text that is null or has no letter is ``und`` with score 0;
every row of the input has one row in the result.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField

from ridelake.llm.texts import fold, text_bytes, with_text_columns
from ridelake.session import table_path

STRETCH = 64
STATE = 8
SIDE_BY_SIDE = 2048  # stretches that run through the network together
SAMPLE_TEXTS = 750  # most texts of one language used for training, one stretch of each
UNKNOWN = "und"

_ASCII_LETTER = re.compile(rb"[A-Za-z]")


class _Reader:
    """A gated recurrent unit over byte columns; rows of every array are units, columns are stretches."""

    def __init__(self, weights: dict[str, np.ndarray], side: str):
        self.bytes, self.back = weights[f"{side}_bytes"], weights[f"{side}_back"]

    def run(self, columns: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list]:
        """``columns`` is (time, stretches).  Returns all states, and what learning needs if ``keep``."""
        h = self.back.shape[1]
        state = np.zeros((h, columns.shape[1]), np.float32)
        states, seen = np.empty((len(columns), *state.shape), np.float32), []
        for t, column in enumerate(columns):
            gate = np.take(self.bytes, column, axis=1)
            fed = self.back @ state
            # Gates are sigmoids, written as tanh of half the argument (the weights hold the half).
            two = np.tanh(gate[: 2 * h] + fed[: 2 * h])
            two += 1
            two *= 0.5
            new = np.tanh(gate[2 * h :] + two[h:] * fed[2 * h :])
            if keep:
                seen.append((state, two, new, fed[2 * h :]))
            state = new + two[:h] * (state - new)
            states[t] = state
        return states, seen

    def learn(self, columns: np.ndarray, seen: list, gradient: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagation through time: gradients of ``bytes`` and ``back``."""
        h = self.back.shape[1]
        to_back, later = np.zeros_like(self.back), np.zeros_like(gradient[0])
        fed_by_bytes = np.empty((3 * h, *columns.shape), np.float32)
        for t in range(len(columns) - 1, -1, -1):
            before, two, new, fed = seen[t]
            keep, reset = two[:h], two[h:]
            g = gradient[t] + later
            g_new = g * (1 - keep) * (1 - new * new)
            inner = np.concatenate([2 * g * (before - new) * keep * (1 - keep), 2 * g_new * fed * reset * (1 - reset), g_new])
            fed_by_bytes[:, t] = inner
            inner[2 * h :] *= reset
            to_back += inner @ before.T
            later = g * keep + self.back.T @ inner
        flat = columns.ravel()
        to_bytes = np.stack([np.bincount(flat, unit.ravel(), 256) for unit in fed_by_bytes]).astype(np.float32)
        return to_bytes, to_back


def _softmax(x: np.ndarray) -> np.ndarray:
    x -= x.max(axis=0)
    np.exp(x, out=x)
    x /= x.sum(axis=0)
    return x


def stretches(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Byte rows of ``STRETCH`` (ASCII in lower case, zeros behind each text), and the rows of each text."""
    joined = b"".join([t.lower() + bytes(-len(t) % STRETCH) for t in texts])
    counts = np.fromiter((-(-len(t) // STRETCH) for t in texts), np.int64, len(texts))
    return np.frombuffer(joined, np.uint8).reshape(-1, STRETCH), counts


@dataclass
class LanguageModel:
    languages: list[str]
    weights: dict[str, np.ndarray]

    def positions(self, rows: np.ndarray) -> np.ndarray:
        """Summed position probabilities of every stretch, as (languages, stretches)."""
        columns = np.ascontiguousarray(rows.T)
        there, _ = _Reader(self.weights, "there").run(columns)
        again, _ = _Reader(self.weights, "again").run(columns[::-1])
        total = np.zeros((len(self.languages), len(rows)), np.float32)
        out, shift = self.weights["out"], self.weights["shift"]
        for t, column in enumerate(columns):
            p = _softmax(out[:, :STATE] @ there[t] + out[:, STATE:] @ again[-1 - t] + shift)
            p *= column != 0
            total += p
        return total

    def predict(self, texts: list[bytes]) -> tuple[list[str], list[float]]:
        if not self.languages:
            return [UNKNOWN] * len(texts), [0.0] * len(texts)
        rows, counts = stretches(texts)
        parts = [self.positions(rows[i : i + SIDE_BY_SIDE]) for i in range(0, len(rows), SIDE_BY_SIDE)]
        ends = np.concatenate(([0], np.cumsum(counts)))
        sums = np.cumsum(np.concatenate([np.zeros((len(self.languages), 1)), *parts], axis=1, dtype=np.float64), axis=1)
        pooled = (sums[:, ends[1:]] - sums[:, ends[:-1]]).T
        pooled /= np.maximum(pooled.sum(axis=1, keepdims=True), 1e-9)
        best = pooled.argmax(axis=1)
        known = [has_letter(t) for t in texts]
        return (
            [self.languages[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)],
            [min(1.0, float(p[b])) if k else 0.0 for p, b, k in zip(pooled, best, known, strict=True)],
        )


def has_letter(text: bytes) -> bool:
    return bool(_ASCII_LETTER.search(text)) or any(c.isalpha() for c in text.decode(errors="ignore"))


def train(texts: list[bytes], langs: list[str], steps: int = 240, batch: int = 256, seed: int = 3) -> LanguageModel:
    """Learns to label every position of short stretches.  Without texts there are no languages to predict."""
    languages = sorted(set(langs))
    if not languages:
        return LanguageModel([], {})
    rng = np.random.default_rng(seed)
    rows = np.stack([np.frombuffer(t.lower()[:STRETCH].ljust(STRETCH, b"\0"), np.uint8) for t in texts])
    labels = np.array([languages.index(x) for x in langs])
    # Languages weigh alike however many texts each has.
    weight = (1 / np.bincount(labels))[labels]
    weight /= weight.sum()
    draw = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
    weights = {f"{side}_{part}": draw(3 * STATE, 256 if part == "bytes" else STATE) for side in ("there", "again") for part in ("bytes", "back")}
    weights |= {"out": draw(len(languages), 2 * STATE), "shift": np.zeros((len(languages), 1), np.float32)}
    first = {k: np.zeros_like(v) for k, v in weights.items()}
    second = {k: np.zeros_like(v) for k, v in weights.items()}
    for step in range(1, steps + 1):
        chosen = rng.choice(len(rows), batch, p=weight)
        columns = np.ascontiguousarray(rows[chosen].T)
        there, again = _Reader(weights, "there"), _Reader(weights, "again")
        states, seen = there.run(columns, keep=True)
        turned, seen_back = again.run(columns[::-1], keep=True)
        both = np.concatenate([states, turned[::-1]], axis=1)
        p = _softmax(np.moveaxis(weights["out"] @ both, 1, 0) + weights["shift"][:, :, None])
        p[labels[chosen], :, np.arange(batch)] -= 1
        p *= (columns != 0) / np.float32(columns.size)
        back = np.einsum("kh,ktb->thb", weights["out"], p)
        gradient = {"out": np.einsum("ktb,thb->kh", p, both), "shift": p.sum(axis=(1, 2))[:, None]}
        gradient["there_bytes"], gradient["there_back"] = there.learn(columns, seen, back[:, :STATE])
        gradient["again_bytes"], gradient["again_back"] = again.learn(columns[::-1], seen_back, back[::-1, STATE:])
        rate = 0.03 * min(1.0, 2 * (1 - step / (steps + 1)))
        for k, g in gradient.items():
            first[k] += 0.1 * (g - first[k])
            second[k] += 0.02 * (g * g - second[k])
            scale = rate * np.sqrt(1 - 0.98**step) / (1 - 0.9**step)
            weights[k] = weights[k] - np.float32(scale) * first[k] / (np.sqrt(second[k]) + 1e-7)
    return LanguageModel(languages, weights)


def fit(examples: DataFrame) -> LanguageModel:
    """Trains on a bounded sample of rows (doc_id, text, lang): one stretch out of each of ``SAMPLE_TEXTS`` texts per language."""
    known = examples.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    place = F.pmod(F.xxhash64("doc_id", "lang"), F.greatest(F.length("text") - STRETCH, F.lit(1))).cast("int") + 1
    piece = known.select("doc_id", "lang", F.col("text").substr(place, F.lit(STRETCH)).alias("text"))
    # As a rank below 1,000 it is applied before the shuffle, too, so a common language sends few rows.
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id", "text"))
    sample = piece.withColumn("_rank", rank).filter(F.col("_rank") <= SAMPLE_TEXTS).toPandas().sort_values(["doc_id", "text"])
    return train([t.encode() for t in sample["text"]], list(sample["lang"]))


def predict_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Replaces the column ``text`` by ``lang_pred`` and ``score``; the other columns pass through."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def make():
        return lambda texts: list(shared.value.predict(text_bytes(texts)))

    new = [StructField("lang_pred", StringType()), StructField("score", DoubleType())]
    return with_text_columns(documents, "text", new, make)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, with a quarter of the documents held out of training."""
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    model = fit(documents.select("doc_id", "text", "lang").filter(fold(F.col("doc_id"), 4) != 2))
    predicted = predict_languages(documents.select("doc_id", "text"), model)
    return predicted.select("doc_id", (fold(F.col("doc_id"), 4) == 2).alias("held_out"), "lang_pred", "score")
