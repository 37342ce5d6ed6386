"""Packing tokenized documents into fixed-length training sequences, best two fit.

Documents become pieces of at most ``SEQUENCE`` tokens.  How pieces combine
depends on their lengths alone, so the packing is planned on the number of
pieces of each length, a table that no corpus outgrows: fill a sequence with
the longest pieces that still fit, then replace its shortest piece by two
unpacked ones that fill the larger gap better, and repeat that pattern as often
as the counts allow.  Each piece then finds its place from its length and its
number among pieces of that length.

Defined results: a null text is an empty one, which is a piece of the end token
alone; repeated rows are packed once each.
"""

from __future__ import annotations

import os
import re
from array import array
from bisect import bisect_right
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ridelake.llm.bpe import byte_letters
from ridelake.llm.components import staged
from ridelake.llm.texts import map_batches, slices
from ridelake.session import table_path

SEQUENCE = 2048
END = 0
SALTS = 64  # pieces of one length are numbered in so many parts side by side
CACHED = 300_000  # words whose ids a task remembers
SLICE_BYTES = 1 << 20  # text cut into words at a time
# How byte-level vocabularies of this family split text before merging.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class WordCache:
    """Token ids of texts, as little-endian unsigned 32-bit bytes, with the ids of repeated words remembered.

    A byte-level tokenizer never joins characters across a space that stands
    between two visible characters, so texts are cut there.  Texts with other
    white space beside a space are encoded whole.  New words go to a second
    encoder over the same vocabulary that is quicker on short texts.
    """

    def __init__(self, path: str):
        # Spark runs one task per core; more threads would only take memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        letters = {letter: byte for byte, letter in enumerate(byte_letters())}
        special = {t.content for t in self.tokenizer.get_added_tokens_decoder().values()}
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True).items()
        # Such vocabularies number their tokens in the order of the merges.
        ranks = {bytes([letters[c] for c in token]): i for token, i in vocabulary if token not in special}
        self.special = re.compile("|".join(map(re.escape, special)) or "(?!)")
        self.words = tiktoken.Encoding("words", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.led = np.zeros(max(ranks.values(), default=0) + 1, bool)
        self.led[[i for token, i in ranks.items() if token[0] == 32]] = True
        self.first: dict[str, bytes | None] = {}
        self.later: dict[str, bytes | None] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        out = []
        for i in range(0, len(texts), 1000):
            found = self.tokenizer.encode_batch_fast(texts[i : i + 1000], add_special_tokens=False)
            out += [np.array(x.ids, dtype="<u4").tobytes() for x in found]
        return out

    def _learn(self, cache: dict, words: set[str], lead: str) -> None:
        if len(cache) > CACHED:
            cache.clear()
        new = words.difference(cache)
        plain = [w for w in new if w.strip() == w != ""] if lead else [w for w in new if w and not w[-1].isspace()]
        if len(plain) < len(new):
            cache.update(dict.fromkeys(new))
        if lead and plain:
            cache.update(zip(plain, self._led_by_spaces(plain), strict=True))
        encode, special = self.words.encode_ordinary, self.special.search
        if not lead or special(" ".join(plain)):
            for w in plain:
                if special(w):
                    cache[w] = self._encode([lead + w])[0]
                elif not lead:
                    cache[w] = array("I", encode(w)).tobytes()

    def _led_by_spaces(self, words: list[str]) -> list[bytes]:
        """Ids of words with a space before each, encoded as one text: only a word's first token starts with a space."""
        ids = self.words.encode_to_numpy(" " + " ".join(words), disallowed_special=()).astype("<u4")
        cuts, raw = [*(4 * np.flatnonzero(self.led[ids])).tolist(), 4 * len(ids)], ids.tobytes()
        return [raw[a:b] for a, b in pairwise(cuts)]

    def ids(self, texts: list[str]) -> list[bytes]:
        cut = [t.split(" ") for t in texts]
        self._learn(self.first, {words[0] for words in cut}, "")
        self._learn(self.later, set().union(*(words[1:] for words in cut)), " ")
        first, later, out = self.first, self.later, []
        for text, words in zip(texts, cut, strict=True):
            try:
                out.append(first[words[0]] + b"".join(map(later.__getitem__, words[1:])))
            except TypeError:
                out.append(self._encode([text])[0])
        return out


def token_pieces(documents: DataFrame, tokenizer: str, key: str = "doc_id", size: int = SEQUENCE) -> DataFrame:
    """Pieces (key, piece, start, length, ids) of every document, an end token behind each.

    ``ids`` holds little-endian unsigned 32-bit numbers.  Where a document is
    longer than ``size``, its first piece takes what full pieces leave over.
    """
    end = np.array([END], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = WordCache(tokenizer)
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                texts = [t or "" for t in part.column("text").to_pylist()]
                rows, piece, start, length, ids = [], [], [], [], []
                for row, found in enumerate(cache.ids(texts)):
                    found += end
                    n = len(found) // 4
                    begin, to = 0, (n - 1) % size + 1
                    for k in range(-(-n // size)):
                        rows.append(row)
                        piece.append(k)
                        start.append(begin)
                        length.append(to - begin)
                        ids.append(found[4 * begin : 4 * to])
                        begin, to = to, to + size
                columns = [part.column(key).take(pa.array(rows, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(ids, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=[key, "piece", "start", "length", "ids"])

    kind = documents.schema[key].dataType.simpleString()
    return map_batches(documents.select(key, "text"), run, f"`{key}` {kind}, piece int, start long, length long, ids binary")


def best_two_fit(counts: dict[int, int], size: int = SEQUENCE) -> list[tuple[list[int], int]]:
    """Patterns of piece lengths with the number of sequences of each; uses every counted piece once."""
    left = {length: n for length, n in counts.items() if n > 0}
    present = sorted(left)
    patterns = []
    while present:
        taken: dict[int, int] = {}
        gap, at = size, len(present)
        while at:
            at = bisect_right(present, gap, 0, at)
            while at and left[present[at - 1]] == taken.get(present[at - 1], 0):
                at -= 1
            if at:
                length = present[at - 1]
                taken[length] = taken.get(length, 0) + 1
                gap -= length
        last = min(taken)
        if gap:
            pair = _best_pair(present, left, taken, gap + last)
            if sum(pair) > last:
                taken[last] -= 1
                for length in pair:
                    taken[length] = taken.get(length, 0) + 1
                taken = {length: n for length, n in taken.items() if n}
        times = min(left[length] // n for length, n in taken.items())
        patterns.append(([length for length, n in sorted(taken.items(), reverse=True) for _ in range(n)], times))
        for length, n in taken.items():
            left[length] -= n * times
            if not left[length]:
                present.remove(length)
    return patterns


def _best_pair(present: list[int], left: dict[int, int], taken: dict[int, int], room: int) -> tuple[int, int]:
    """The two unpacked pieces that fill ``room`` best; zeros if none fit."""
    free = [x for x in present[: bisect_right(present, room)] if left[x] > taken.get(x, 0)]
    best, low, high = (0, 0), 0, len(free) - 1
    while low <= high:
        total = free[low] + free[high]
        if total > room or (low == high and left[free[low]] < taken.get(free[low], 0) + 2):
            high -= 1
            continue
        if total > sum(best):
            best = (free[low], free[high])
        low += 1
    return best


def place(pieces: DataFrame, size: int = SEQUENCE) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to rows that have a ``length`` of 1 to ``size``.

    ``pieces`` is read twice and should be a stored table.
    """
    names = [c for c in pieces.columns if c != "length"]
    salted = pieces.withColumn("_salt", F.pmod(F.xxhash64(*names), F.lit(SALTS)).cast("int"))
    # At most ``size`` times ``SALTS`` rows reach the Spark driver.
    counts = np.zeros((size + 1, SALTS), np.int64)
    for length, salt, n in salted.groupBy("length", "_salt").count().collect():
        counts[length, salt] = n
    before = np.cumsum(counts, axis=1) - counts
    totals = {length: int(n) for length, n in enumerate(counts.sum(axis=1))}
    used = dict.fromkeys(totals, 0)
    slots, sequence = [], 0
    for lengths, times in best_two_fit(totals, size):
        offset = 0
        for length in dict.fromkeys(lengths):
            n = lengths.count(length)
            slots.append((length, used[length], sequence, n, offset))
            used[length] += n * times
            offset += n * length
        sequence += times
    table = np.array(sorted(slots), dtype=np.int64).reshape(-1, 5)
    keys = (table[:, 0] << 48) + table[:, 1]
    shared = pieces.sparkSession.sparkContext.broadcast((before, table, keys))
    numbered = salted.withColumn("_number", F.row_number().over(Window.partitionBy("length", "_salt").orderBy(*names)))
    kept = pieces.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, table, keys = shared.value
        for batch in batches:
            length, salt, number = (batch.column(c).to_numpy() for c in ("length", "_salt", "_number"))
            rank = before[length, salt] + number - 1
            slot = table[np.searchsorted(keys, (length << 48) + rank, side="right") - 1].T
            turn = rank - slot[1]
            made = [pa.array(slot[2] + turn // np.maximum(slot[3], 1)), pa.array(slot[4] + turn % np.maximum(slot[3], 1) * length)]
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in kept] + made, names=[*kept, "sequence_id", "offset"])

    schema = StructType([*pieces.schema.fields, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    return map_batches(numbered, run, schema)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its token ids."""
    return packed(spark.read.parquet(table_path(data_dir, "documents")))


def packed(documents: DataFrame) -> DataFrame:
    """Places the documents' pieces; token ids are reduced to a checksum before anything is stored."""
    pieces = token_pieces(documents, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    narrow = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return place(staged(narrow, "pieces"))
