"""Byte-pair encoding by dynamic programming over prefixes, and decoding.

For every prefix of a word exactly one token can come last in its encoding.
An automaton over the vocabulary reports, prefix by prefix, all tokens that
end there.  The right one is the token that can stand behind the last token of
the shorter prefix: the pair is possible if no merge across its border would
have come before the merges that build the two tokens.  Following the last
tokens back from the whole word gives the same ids as merging step by step, in
time that does not depend on how many merges the word takes.

Defined results: a null text is an empty one and has no tokens; repeated rows
are encoded alike.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ridelake.llm.texts import map_batches, slices
from ridelake.session import table_path

CACHED = 300_000  # words whose tokens a Python worker remembers
SLICE_BYTES = 1 << 20  # text encoded at a time
NEVER = 1 << 60

_PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{L}\p{N}]+")
# Separators that Python's split takes for white space and Unicode does not.
_NOT_SPACE = "\x1c\x1d\x1e\x1f"
_SPACE = re.compile("[\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]+")
# Characters that every version of Unicode classes alike; others are split by the vocabulary file's own rules.
_SETTLED = re.compile("[\\0-\\u024f]*")
_END = "\n"  # stands for the end-of-word mark inside the automaton


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


class WordBpe:
    """Encoder and decoder for a vocabulary file whose words end in a mark and carry no white space."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        model = stored["model"]
        self.rules = Tokenizer.from_file(path)
        self.mark = model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        self.names = {i: token for token, i in model["vocab"].items()} | {i: t for t, i in self.special.items()}
        self.letters = byte_letters()
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        ids = model["vocab"]
        self.merges: dict[tuple[int, int], int] = {}
        self.made: dict[int, tuple[int, int, int]] = {}  # token: left part, right part, rank of the merge
        for rank, (left, right) in enumerate(model["merges"]):
            self.merges[ids[left], ids[right]] = rank
            self.made[ids[left + right]] = (ids[left], ids[right], rank)
        self.ends = ahocorasick.Automaton()
        for token, i in ids.items():
            if token not in self.special:
                shape = token.removesuffix(self.mark) + _END if token.endswith(self.mark) and token != self.mark else token
                self.ends.add_word(shape, (i, len(shape)))
        self.ends.make_automaton()
        self.fits: dict[tuple[int, int], bool] = {}
        self.known: dict[str, list[int]] = {}
        self.edges: tuple[dict, dict] = ({}, {})

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """Tokens that stand at one edge while ``token`` is built, each with the rank that ends it."""
        found = self.edges[side].get(token)
        if found is None:
            found, part, until = [], token, NEVER
            while True:
                found.append((part, until))
                if part not in self.made:
                    break
                until = self.made[part][2]
                part = self.made[part][side]
            self.edges[side][token] = found
        return found

    def _fit(self, left: int, right: int) -> bool:
        """Whether ``left`` and ``right`` stay apart when their joined text is encoded."""
        for a, a_until in self._edge(left, 1):
            for b, b_until in self._edge(right, 0):
                rank = self.merges.get((a, b))
                # Of equal merges the leftmost comes first.
                if rank is not None and rank < a_until and rank <= b_until:
                    return False
        return True

    def word(self, word: str) -> list[int]:
        """Token ids of one word, given in byte letters."""
        found = self.known.get(word)
        if found is None:
            if len(self.known) > CACHED:
                self.known.clear()
            found = self.known[word] = self._solved(word)
        return found

    def _solved(self, word: str) -> list[int]:
        last: list[tuple[int, int] | None] = [None] * (len(word) + 2)
        for end, (token, length) in self.ends.iter(word + _END):
            if last[end + 1] is None:
                start = end + 1 - length
                before = last[start]
                if start:
                    if before is None:
                        continue
                    pair = (before[0], token)
                    fit = self.fits.get(pair)
                    if fit is None:
                        if len(self.fits) > CACHED:
                            self.fits.clear()
                        fit = self.fits[pair] = self._fit(*pair)
                    if not fit:
                        continue
                last[end + 1] = (token, start)
        out, at = [], len(word) + 1
        while at:
            token, at = last[at]
            out.append(token)
        return out[::-1]

    def chunk(self, text: str) -> list[int]:
        """Token ids of a text without white space."""
        out = []
        for part in self.split_special.split(text) if self.split_special else [text]:
            if part in self.special:
                out.append(self.special[part])
                continue
            if part.isascii() and part.isprintable():
                for word in _PARTS.findall(part.lower()):
                    out += self.word(word)
            elif _SETTLED.fullmatch(part):
                for word in _PARTS.findall(unicodedata.normalize("NFC", part).lower()):
                    out += self.word("".join([self.letters[b] for b in word.encode()]))
            else:
                part = self.rules.normalizer.normalize_str(part)
                for word, _ in self.rules.pre_tokenizer.pre_tokenize_str(part):
                    out += self.word(word)
        return out

    def encode(self, text: str) -> list[int]:
        return [i for chunk in words(text) for i in self.chunk(chunk)]

    def decode(self, ids: list[int]) -> str:
        """Tokens as the vocabulary writes them, a space between: such files name no decoder."""
        return " ".join([self.names[i] for i in ids])


def words(text: str) -> list[str]:
    if any(c in text for c in _NOT_SPACE):
        return [w for w in _SPACE.split(text) if w]
    return text.split()


class _Remembered(dict):
    """Ids and decoded tokens of each chunk as text; forgets everything when full."""

    def __init__(self, bpe: WordBpe):
        super().__init__()
        self.bpe = bpe

    def __missing__(self, chunk: str) -> tuple[str, str]:
        if len(self) > CACHED:
            self.clear()
        ids = self.bpe.chunk(chunk)
        found = self[chunk] = (" ".join(map(str, ids)), self.bpe.decode(ids))
        return found


@lru_cache(maxsize=1)
def _remembered(vocabulary: str) -> _Remembered:
    """One memory for all tasks that a Python worker runs."""
    return _Remembered(WordBpe(vocabulary))


def encoded(documents: DataFrame, vocabulary: str, key: str = "doc_id") -> DataFrame:
    """(key, ids, decoded) of every row: its token ids as decimal numbers with a space between, and those decoded."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        remembered = _remembered(vocabulary)
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                ids, decoded = [], []
                for text in part.column("text").to_pylist():
                    found = [remembered[w] for w in words(text or "")]
                    ids.append(" ".join([f[0] for f in found]))
                    decoded.append(" ".join([f[1] for f in found]))
                yield pa.RecordBatch.from_arrays([part.column(key), pa.array(ids, pa.string()), pa.array(decoded, pa.string())], names=[key, "ids", "decoded"])

    kind = documents.schema[key].dataType.simpleString()
    return map_batches(documents.select(key, "text"), run, f"`{key}` {kind}, ids string, decoded string")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count, and digests of the token ids and of the decoded text, of every document."""
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    found = encoded(documents, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    count = F.when(F.col("ids") == "", 0).otherwise(F.length("ids") - F.length(F.translate("ids", " ", "")) + 1)
    return found.select("doc_id", count.cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
