"""Document fingerprints that keep every shingle hash below a fixed fraction of all hashes.

Which shingles are kept depends on their hash alone, not on the document, so
the kept hashes of two texts are samples of the same shingles.  That makes
fingerprints mergeable (the union describes both texts together) and lets a
short text be found inside a very long one, which fixed-size sketches cannot.

Defined results: a null text is an empty one; a text without words has the
empty fingerprint; a text of fewer words than a shingle is one shingle.  A text
none of whose hashes lies below the limit keeps its smallest one, so different
texts do not share the empty fingerprint.  Two empty fingerprints are alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ridelake.llm.texts import map_batches, text_bytes

SHINGLE_WORDS = 5
FRACTION = 4  # one of so many hashes is kept
HASH_BITS = 48
SLICE_BYTES = 2 << 20

_DIGITS = HASH_BITS // 4
_rng = np.random.default_rng(48)
_BYTES = _rng.integers(1, 2**64, 256, dtype=np.uint64)
_BYTES[[9, 10, 11, 12, 13, 32]] = 0  # white space
_PLACES = _rng.integers(0, 2**63, 4096, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_ORDER = _rng.integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mix(x: np.ndarray) -> np.ndarray:
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def shingle_hashes(texts: list[bytes], words: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """The hashes of each text's word shingles, in order."""
    raw = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    begins = np.concatenate(([0], np.cumsum([len(t) + 1 for t in texts])))
    code = _BYTES[raw]
    word = np.concatenate(([False], code != 0))
    starts = np.flatnonzero(word[1:] & ~word[:-1])
    if not len(starts):
        return [np.zeros(0, np.uint64) for _ in texts]
    begun = np.zeros(len(raw), np.int32)
    begun[starts] = starts
    place = np.arange(len(raw), dtype=np.int32) - np.maximum.accumulate(begun)
    code *= _PLACES[place & 4095]
    each = _mix(np.add.reduceat(code, starts))
    firsts = np.searchsorted(starts, begins)
    padded = np.concatenate((each, np.zeros(words, np.uint64)))
    hashes = _mix(sum(padded[i : i + len(each)] * _ORDER[i] for i in range(words)))
    out = []
    for a, b in zip(firsts[:-1], firsts[1:], strict=True):
        if b - a >= words or a == b:
            out.append(hashes[a : max(a, b - words + 1)])
        else:
            out.append(_mix((each[a:b] * _ORDER[: b - a]).sum(keepdims=True)))
    return out


def kept_hashes(hashes: np.ndarray, fraction: int = FRACTION) -> np.ndarray:
    """The distinct hashes below the limit, sorted; the smallest one if none is."""
    short = hashes >> np.uint64(64 - HASH_BITS)
    low = np.unique(short[short < (1 << HASH_BITS) // fraction])
    return low if len(low) or not len(short) else short.min(keepdims=True)


def written(kept: np.ndarray) -> str:
    return kept.astype(">u8").tobytes().hex() if HASH_BITS == 64 else "".join([f"{h:0{_DIGITS}x}" for h in kept.tolist()])


def read(fingerprint: str) -> set[int]:
    return {int(fingerprint[i : i + _DIGITS], 16) for i in range(0, len(fingerprint), _DIGITS)}


def merged(fingerprints: list[str], fraction: int = FRACTION) -> str:
    """The fingerprint of texts taken together (shingles across their borders aside)."""
    every = np.array(sorted(set().union(*map(read, fingerprints))), np.uint64)
    return written(kept_hashes(every << np.uint64(64 - HASH_BITS), fraction))


def likeness(a: np.ndarray, b: np.ndarray) -> tuple[float, float]:
    """Estimates from kept hashes: shared part of all shingles, and of the shorter text's shingles."""
    if not len(a) or not len(b):
        return (1.0, 1.0) if len(a) == len(b) else (0.0, 0.0)
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return shared / (len(a) + len(b) - shared), shared / min(len(a), len(b))


def compared(rows: DataFrame, key: str, text: str, others: dict[str, str]) -> DataFrame:
    """Fingerprints ``text`` and the other text columns of each row, and compares them.

    ``others`` maps a name to a text column.  Result: the key, ``fingerprint``,
    and per name ``<name>_fingerprint``, ``near_<name>`` and ``within_<name>``
    (the share of the shorter text that the longer one holds).
    """
    kind = rows.schema[key].dataType.simpleString()
    names = [key, "fingerprint"]
    schema = f"`{key}` {kind}, fingerprint string"
    for name in others:
        names += [f"{name}_fingerprint", f"near_{name}", f"within_{name}"]
        schema += f", {name}_fingerprint string, near_{name} double, within_{name} double"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            step = max(1, batch.num_rows * SLICE_BYTES // max(1, batch.nbytes))
            for at in range(0, batch.num_rows, step):
                part = batch.slice(at, step)
                kept = {c: [kept_hashes(h) for h in shingle_hashes(text_bytes(part.column(c)))] for c in {text, *others.values()}}
                columns = [part.column(key), pa.array([written(k) for k in kept[text]], pa.string())]
                for column in others.values():
                    near = [likeness(a, b) for a, b in zip(kept[text], kept[column], strict=True)]
                    columns.append(pa.array([written(k) for k in kept[column]], pa.string()))
                    columns += [pa.array([n[i] for n in near], pa.float64()) for i in (0, 1)]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return map_batches(rows.select(*dict.fromkeys([key, text, *others.values()])), run, schema)
