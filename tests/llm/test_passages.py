"""Repeated passages against a table of all strings.  All texts are made up for the tests."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridelake.llm import passages

DOCS = "doc_id long, text string, found string, tie string, to int"


def _plain(rows):
    holders = {}
    order = lambda d: float("inf") if d is None else d
    texts = [(d, (t or "").encode()) for d, t, *_ in rows]
    for d, t in texts:
        for i in range(len(t) - 49):
            holders[t[i : i + 50]] = min(order(d), holders.get(t[i : i + 50], float("inf")))
    out = []
    for d, t in texts:
        gone = np.zeros(len(t) + 1, bool)
        for i in range(len(t) - 49):
            if holders[t[i : i + 50]] < order(d):
                gone[i : i + 50] = True
        kept = bytes(np.frombuffer(t, np.uint8)[~gone[:-1]])
        out.append((str(d), len(t), int(gone.sum()), int((gone[1:] < gone[:-1]).sum()), hashlib.sha256(kept).hexdigest()))
    return sorted(out)


def _found(df):
    found = passages.without_repeats(df).select("doc_id", F.octet_length("text") + F.col("n_removed"), "n_removed", "n_spans", F.sha2("text", 256))
    return sorted((str(r[0]), *r[1:]) for r in found.collect())


@pytest.mark.parametrize("sizes", [{}, {"LEAST_BUCKETS": 1, "SORTED_BYTES": 500}])
def test_equals_a_table_of_all_strings(spark, monkeypatch, sizes):
    for name, value in sizes.items():
        monkeypatch.setattr(passages, name, value)
    rng = random.Random(12)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 7)))
    passage = [" ".join(word() for _ in range(rng.randint(8, 60))) for _ in range(12)]
    piece = lambda: rng.choice(passage)[rng.choice([0, 0, 3]) :][: rng.choice([49, 50, 51, 400, 400])]
    rows = [(i * 7 % 101, word() + " ".join(piece() if rng.random() < 0.5 else word() for _ in range(rng.randint(1, 9))), "x", "y", 1) for i in range(101)]
    line = "the same line again and again, in many documents\n"
    rows += [(200 + i, line * rng.randint(1, 9), "x", None, 1) for i in range(20)]
    rows += [(300, None, "x", "y", 1), (301, "", "x", "y", 1), (302, "ab" * 60_000, "x", "y", 1), (303, "ba" * 40, "x", "y", 1), (304, "x" * 49, "x", "y", 1), (305, "x" * 49, "x", "y", 1)]
    rows += [rows[3], (rows[4][0], rows[5][1], None, None, None), (None, rows[6][1], None, None, None), (None, rows[6][1] + rows[7][1], None, None, None), (-5, rows[8][1], "x", "y", 1)]
    assert _found(spark.createDataFrame(rows, DOCS).repartition(5)) == _plain(rows)


def test_empty_and_short_tables(spark):
    assert _found(spark.createDataFrame([], DOCS)) == []
    rows = [(1, "short", "x", "y", 1), (2, None, "x", "y", 1)]
    assert _found(spark.createDataFrame(rows, DOCS)) == _plain(rows)


def test_suffixes_are_sorted_by_their_first_symbols():
    rng = np.random.default_rng(3)
    for _ in range(400):
        text, depth = rng.integers(1, rng.integers(2, 5), rng.integers(0, 40)), int(rng.choice([1, 3, 4, 10, 50]))
        order = passages.suffix_order(text, depth)
        starts = [tuple(text[i : i + depth]) for i in order]
        assert sorted(order) == list(range(len(text))) and starts == sorted(starts)
