"""Vector codes against Lloyd's steps written out in plain Python.  All vectors are made up for the tests."""

import hashlib
import math
import random

import pytest

from ridelake.llm import codebooks

VECTORS = "vec_id long, embedding array<float>, label int, code string, salt int"


def _plain(rows):
    kept = [(v, e, label) for v, e, label, *_ in rows if e and all(x is not None and math.isfinite(x) for x in e)]
    width = len(kept[0][1]) // 16
    whole = [[math.floor(256 * x) for x in e] for _, e, _ in kept]
    parts = [[tuple(w[p * width : p * width + width]) for p in range(16)] for w in whole]
    first = sorted(range(len(kept)), key=lambda i: (kept[i][0] is None, kept[i][0] or 0, kept[i][1]))[:64]
    books = [[parts[i][p] for i in first] for p in range(16)]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    nearest = lambda p, part: min((far(part, e), i) for i, e in enumerate(books[p]))
    for _ in range(2):
        told = [[nearest(p, v[p])[1] for p in range(16)] for v in parts]
        for p in range(16):
            for i in range(len(books[p])):
                mine = [v[p] for v, t in zip(parts, told, strict=True) if t[p] == i]
                if mine:
                    books[p][i] = tuple(sum(c) // len(mine) for c in zip(*mine, strict=True))
    last = [[nearest(p, v[p]) for p in range(16)] for v in parts]
    errors = [sum(d for d, _ in row) for row in last]
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    by_label = {label: sum(e for e, k in zip(errors, kept, strict=True) if k[2] == label) for _, _, label in kept}
    return sorted(
        (str(k[0]), "".join(f"{i:02x}" for _, i in row), e, by_label[k[2]], digest) for k, row, e in zip(kept, last, errors, strict=True)
    )


@pytest.mark.parametrize("residents", [codebooks.RESIDENTS, 40])
def test_equals_plain_lloyd_steps(spark, monkeypatch, residents):
    monkeypatch.setattr(codebooks, "RESIDENTS", residents)  # few residents: entries are split over several salts
    rng = random.Random(6)
    centres = [[rng.uniform(-0.5, 0.5) for _ in range(32)] for _ in range(9)]
    # Whole 64ths and repeats of one vector bring ties.
    near = lambda c: [round((x + rng.gauss(0, 0.05)) * 64) / 64 for x in c]
    rows = [(i * 3 - 40, near(rng.choice(centres)), rng.choice([1, 1, 2, None]), "x", 1) for i in range(200)]
    rows += [(1000 + i, rows[0][1], 1, None, None) for i in range(80)] + [rows[5], (7, rows[9][1], 2, "x", 1), (None, rows[3][1], None, "x", 1)]
    odd = [None, [], [float("nan")] * 32, [float("inf")] + [0.0] * 31, [None] + [0.5] * 31]
    rows += [(-900 + i, e, 1, "x", 1) for i, e in enumerate(odd)] + [(5000, [0.0] * 32, 3, "x", 1), (5001, [-90.0, 90.0] * 16, 3, "x", 1)]
    found = codebooks.compressed(spark.createDataFrame(rows, VECTORS).repartition(5)).collect()
    assert sorted((str(r[0]), *r[1:]) for r in found) == _plain(rows)


def test_tables_without_usable_vectors_give_no_rows(spark):
    for rows in ([], [(1, None, 1, "x", 1)], [(1, [0.5] * 15, 1, "x", 1)]):
        found = codebooks.compressed(spark.createDataFrame(rows, VECTORS))
        assert found.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"] and found.count() == 0


def test_huge_components_and_other_lengths_do_not_stop_it(spark):
    rows = [(1, [3e38] * 32, 1, "x", 1), (2, [-3e38] * 32, 1, "x", 1), (3, [0.5] * 48, 1, "x", 1)]
    assert sorted(r["vec_id"] for r in codebooks.compressed(spark.createDataFrame(rows, VECTORS)).collect()) == [1, 2]
