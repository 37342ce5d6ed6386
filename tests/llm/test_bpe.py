import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ridelake.llm.bpe import WordBpe, encoded

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


@pytest.fixture(scope="module")
def pair():
    return WordBpe(PATH), Tokenizer.from_file(PATH)


# Made-up texts: repeated letters, marks, contractions, special tokens, combining and odd white-space characters.
ODD = [
    "", " ", "aaaaaaaaaaaaa aaaa aaaaaaa", "It's THEIRS, they'd say: 1234 Ünïcödé", "a<|endoftext|>b <|startoftext|>",
    "<|ENDOFTEXT|>", "ΟΔΟΣ Σ ΣΑΣ", "é ́x", "a\x1cb\x1dc \x85 d\xa0e", "zero​width", "İstanbul ǅ ﬁ ½ ² 一二三", "!!!!!!??!! ((()))",
    "😀😀 👩‍👩‍👧 🇫🇷", "\x00\x01 \x7f", "abababababab" * 40,
]


@pytest.mark.parametrize("text", ODD)
def test_equals_merging_step_by_step(pair, text):
    own, library = pair
    want = library.encode(text, add_special_tokens=False).ids
    assert own.encode(text) == want
    assert own.decode(want) == library.decode(want, skip_special_tokens=False)


@settings(max_examples=400, deadline=None)
@given(st.one_of(st.text(), st.text(alphabet="abcdeinorst' \n", max_size=60)))
def test_equals_merging_step_by_step_on_any_text(pair, text):
    own, library = pair
    assert own.encode(text) == library.encode(text, add_special_tokens=False).ids


def test_rows(spark):
    docs = spark.createDataFrame([(1, "The cat", 0), (1, "The cat", 0), (None, None, 1), (2, "", 2)], "doc_id long, text string, ids int")
    rows = sorted((r.doc_id or 0, r.ids, r.decoded) for r in encoded(docs, PATH).collect())
    assert rows[0] == (0, "", "") and rows[3] == (2, "", "")
    assert rows[1] == rows[2] == (1, "518 2368", "the</w> cat</w>")
    assert encoded(docs.limit(0), PATH).count() == 0
