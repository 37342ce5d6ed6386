"""The filter audit against filters applied one after the other.  All texts are made up for the tests."""

import itertools
import random
import re
from collections import defaultdict

from ridelake.llm import filter_audit

DOCS = "doc_id long, text string, source string, fails int, part string, quality int"
LABELS = "doc_id long, quality int, toxic int"


def _fails(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
    }


def _one_by_one(docs, labels):
    good, toxic = ({d for d, *marks in labels if d is not None and marks[i] == 1} for i in (0, 1))
    failing = []
    for d, text, source, *_ in docs:
        text = text or ""
        copy = d is not None and any(e is not None and e < d and (t or "") == text for e, t, *_ in docs)
        failing.append((d, source or "", _fails(text) | {"E": copy}))
    found, shares = {}, defaultdict(int)
    for part in {s for _, s, _ in failing}:
        rows = [(d, f) for d, s, f in failing if s == part]
        for order in itertools.permutations("ABCDE"):
            left = rows
            for step, name in enumerate(order, 1):
                lost = [r for r in left if r[1][name]]
                left = [r for r in left if not r[1][name]]
                shares[part, name] += len(lost)
                only = sum(f[name] and sum(f.values()) == 1 for _, f in rows)
                found[part, "".join(order), step] = [
                    len(left), len(lost), sum(f[name] for _, f in rows) - len(lost), only,
                    sum(d in good for d, _ in lost), sum(d in toxic for d, _ in lost),
                ]
    return {k: (*v, shares[k[0], k[1][k[2] - 1]]) for k, v in found.items()}


def test_equals_filters_applied_in_turn(spark):
    rng = random.Random(4)
    words = [a + b for a in "bcdfgh" for b in ("ana", "oro", "ili", "eve")] + ["Loud", "SHOUT", "a|b", "x y", "\x0b"]
    texts = [" ".join(rng.choice(words[: rng.choice([3, 24, 29])]) for _ in range(rng.choice([10, 49, 50, 51, 30]))) for _ in range(60)]
    texts += ["", None, " \t\n", "É" * 30, "word " * 30_000, " ".join(f"w{i}" for i in range(50)), "A " + " ".join(f"lower{i}" for i in range(60))]
    docs = [(i, rng.choice(texts), rng.choice(["web", "web", "books", "", None]), 1, "x", 5) for i in range(150)]
    docs += [docs[3], docs[3], (3, "another text under one id", "web", 1, "x", 5), (None, texts[0], "web", 1, "x", 5), (None, None, None, None, None, None)]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 150, 2)] + [(None, 1, 1)]
    found = filter_audit.interactions(spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, LABELS)).collect()
    expected = _one_by_one(docs, labels)
    assert len(found) == len(expected) == 3 * 600
    assert {(r[0], r[1], r[2]): tuple(r[3:]) for r in found} == expected


def test_an_empty_table_gives_no_rows(spark):
    assert filter_audit.interactions(spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS)).count() == 0
