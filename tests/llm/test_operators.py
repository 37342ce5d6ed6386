"""Small cases of the corpus operators: odd rows, empty tables, clashing columns, and brute-force comparisons.

All texts, labels and conversations here are made up for the tests.
"""

import itertools
import os
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from ridelake.llm import chat, language, packing, quality, simhash, sketches, toxicity, vectors
from ridelake.llm.components import components
from ridelake.llm.texts import sample_rows, whole_rows

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score string, row int"
ODD_ROWS = [
    (1, None, None, None, None, "x", 1), (2, "", "en", "a", 0, "x", 1), (3, "!!! 123", "en", "a", 7, "x", 1),
    (4, "the cat sat " * 20_000, "en", "a", 240_000, "x", 1), (5, "the cat sat", "en", "a", 11, "x", 1),
    (5, "the cat sat", "en", "a", 11, "x", 1), (None, "le chat est assis", "fr", None, 17, None, None),
]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD_ROWS, DOCS)


def _texts(seed, words, n, size=30):
    rng = random.Random(seed)
    return [" ".join(rng.choice(words) for _ in range(size)) for _ in range(n)]


PLAIN = ["house", "river", "garden", "window", "letter", "morning", "table", "paper", "street", "winter"]


def test_toxicity_finds_unseen_forms_in_long_texts(spark, odd):
    clean = _texts(1, PLAIN, 120)
    toxic = [t + f" blarghead{ending} " + t for t, ending in zip(_texts(2, PLAIN, 60), itertools.cycle(["s", "ed", "ing", ""]))]
    model = toxicity.train([t.encode() for t in clean + toxic], np.arange(180) >= 120)
    new = [*_texts(3, PLAIN, 30), *(t * 50 + " blargheadish " + t for t in _texts(4, PLAIN, 30))]
    assert (model.scores([t.encode() for t in new]) >= toxicity.TOXIC_FROM).tolist() == [False] * 30 + [True] * 30
    found = toxicity.score_texts(whole_rows(odd, "text"), model)
    assert found.count() == len(ODD_ROWS) and found.filter("score BETWEEN 0 AND 1").count() == len(ODD_ROWS)
    assert toxicity.train([b"a"], np.array([True])).scores([b"a", b""]).max() < 0.01


def test_language_of_held_out_texts(spark, odd):
    words = {"en": ["the", "and", "with", "house", "think"], "de": ["und", "der", "nicht", "schön", "zwischen"]}
    texts = [(t.encode(), lang) for lang, own in words.items() for t in _texts(5, own, 150, 12)]
    model = language.train(*map(list, zip(*texts, strict=True)), steps=60)
    for lang, own in words.items():
        names, scores = model.predict([t.encode() for t in _texts(6, own, 40, 40)])
        assert names.count(lang) >= 38 and max(scores) <= 1
    found = {r.row.doc_id: r.lang_pred for r in language.predict_languages(whole_rows(odd, "text"), model).collect()}
    assert [found[i] for i in (1, 2, 3)] == ["und"] * 3 and found[5] in words
    assert language.predict_languages(odd.limit(0).select("doc_id", "text"), model).count() == 0


def test_languages_without_latin_letters_are_learned(spark):
    words = {"en": ["the", "and", "with", "house"], "ru": ["дом", "река", "что", "только"]}
    rows = [(i, t, lang) for lang, own in words.items() for i, t in enumerate(_texts(15, own, 60, 12))]
    model = language.fit(spark.createDataFrame([*rows, (99, "123", "none"), (98, None, "none")], "doc_id long, text string, lang string"))
    assert model.languages == ["en", "ru"]
    assert model.predict(["река что".encode(), b"the house"])[0] == ["ru", "en"]


def test_sample_holds_the_lowest_hashes(spark):
    rows = spark.range(20_000)
    lowest = [r.id for r in rows.orderBy(F.xxhash64("id"), "id").limit(500).collect()]
    assert [r.id for r in sample_rows(rows, "id", 500).collect()] == lowest
    assert sample_rows(rows, "id", 30_000).count() == 20_000 and sample_rows(rows.limit(0), "id", 5).count() == 0


def test_quality_ignores_a_view_that_tells_nothing():
    rng = np.random.default_rng(7)
    good, junk = _texts(8, PLAIN, 300), [t.upper().replace(" ", "!! ") for t in _texts(9, PLAIN, 100)]
    text = quality.text_features([t.encode() for t in good + junk])
    meta = quality.meta_features(list(rng.choice(["a", "b", None], 400)), [None] * 400, list(rng.integers(0, 900, 400)))
    label = np.repeat([1, 0], [300, 100])
    hidden = np.where(rng.random(400) < 0.5, -1, label)
    assert ((quality.co_train(text, meta, hidden).scores(text, meta) >= quality.KEEP_FROM) == label).all()
    assert quality.co_train(text, meta, np.full(400, 1)).scores(text, meta).min() == 1


@pytest.mark.parametrize("kind", ["words", "order", "repeats"])
def test_quality_tells_junk_in_ordinary_letters(kind):
    # All texts are made up: junk has the letters and word lengths of good texts.
    rng = random.Random(18)
    good = _texts(19, PLAIN, 400)
    if kind == "words":
        junk = [" ".join(w[::-1] for w in t.split()) for t in _texts(20, PLAIN, 200)]
    elif kind == "order":
        good, junk = ([" ".join(PLAIN[(at + i * step) % 10] for i in range(30)) for at in (rng.randrange(10) for _ in range(n))] for step, n in ((1, 400), (3, 200)))
    else:
        good = [" ".join(w for _ in range(3) for w in rng.sample(PLAIN, 10)) for _ in range(400)]
        junk = [" ".join(rng.sample(PLAIN, 2) * 15) for _ in range(200)]
    text, meta = quality.text_features([t.encode() for t in good + junk]), quality.meta_features(*[[None] * 600] * 3)
    label = np.repeat([1, 0], [400, 200])
    known = np.where(np.arange(600) % 2, label, -1)
    kept = quality.co_train(text, meta, known).scores(text, meta) >= quality.KEEP_FROM
    assert (kept == label)[known < 0].mean() > 0.97


def test_repeated_words_are_measured_per_text():
    found = quality.text_features([b"a a a b", b"", b"b c d", b"  "])
    assert np.allclose(found[:, -2], [0.5, 0, 0, 0])


def _simhash(text, words=3):
    tokens = text.encode().lower().split()
    shingles = [b" ".join(tokens[i : i + words]) for i in range(max(1, len(tokens) - words + 1))] if tokens else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_fingerprints_by_definition():
    for text in ["", "One", "One two", "a b c d e f g", "x y " * 50, "é\tß\n\u00a0z"]:
        assert simhash.fingerprint(text.encode()) % 2**64 == _simhash(text)


def test_every_near_fingerprint_is_linked(spark):
    rng = np.random.default_rng(11)
    seeds = rng.integers(0, 2**63, 40, dtype=np.uint64)
    codes = [s ^ np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, k, dtype=np.uint64)) if k else s for s in seeds for k in (0, 1, 2, 3, 4, 5)]
    codes = np.unique(np.concatenate([codes, np.arange(40, dtype=np.uint64)]).astype(np.uint64))
    rows = spark.createDataFrame([(i, int(c.view(np.int64))) for i, c in enumerate(codes)], "id long, fingerprint long")
    found = {r.id: r.component for r in components(simhash.near_links(rows)).collect()}
    want = list(range(len(codes)))
    near = np.bitwise_count(codes[:, None] ^ codes) <= 3
    for _ in codes:
        want = [min(want[j] for j in np.flatnonzero(row)) for row in near]
    assert [found.get(i, i) for i in range(len(codes))] == want


def test_groups_of_odd_rows(odd):
    found = {(r.doc_id, r.component_id) for r in simhash.groups(odd).collect()}
    assert {(1, 1), (2, 1), (5, 5)} <= found
    assert simhash.groups(odd.limit(0)).count() == 0


def test_rows_that_share_an_id_or_have_none_are_told_apart(spark):
    one, two, three = (" ".join(f"{w}{i}" for i in range(40)) for w in "abc")
    rows = [(5, one), (5, two), (3, one), (None, two), (None, three), (None, three), (9, None)]
    found = simhash.groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (0, 0), (0, 5), (3, 3), (5, 3), (5, 5), (9, 9)]


def test_pipeline_keeps_one_document_of_each_group(spark):
    one, two, three = (" ".join(f"{w}{i}" for i in range(40)) for w in "abc")
    rows = [(5, one, "x"), (5, two, "x"), (5, two, "x"), (3, one, "x"), (None, two, "x"), (None, three, None), (None, three, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, identity string")
    kept = corpus_pipeline.near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, three), (3, one), (5, two)]
    assert corpus_pipeline.near_duplicates(spark, docs.limit(0), "").count() == 0


def test_pipeline_keeps_documents_when_no_language_is_named(spark):
    rows = [(1, "the river", None), (2, "дом", None), (3, None, None), (4, "12 !", None), (5, "", None)]
    kept = corpus_pipeline.languages(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), "")
    assert sorted(kept.collect()) == rows[:2]


def test_chain_becomes_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (101, 101)], "a long, b long")
    found = {r.id: r.component for r in components(links).collect()}
    assert found == {i: 0 for i in range(1, 61)} | {101: 100}


def test_packing_uses_every_piece_once():
    rng = random.Random(12)
    counts = {rng.randint(1, 100): rng.randint(1, 30) for _ in range(40)}
    patterns = packing.best_two_fit(counts, 100)
    used = {}
    for lengths, times in patterns:
        assert sum(lengths) <= 100
        for length in lengths:
            used[length] = used.get(length, 0) + times
    assert used == counts
    # The last piece of a greedy sequence gives way to two that fill its gap.
    assert packing.best_two_fit({60: 1, 35: 1, 20: 2}, 100)[0] == ([60, 20, 20], 1)


def test_packed_rows_leave_no_gap(odd):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    found = packing.place(packing.token_pieces(odd, path).drop("ids")).toPandas().sort_values(["sequence_id", "offset"])
    assert (found.groupby("sequence_id")["length"].cumsum() - found["length"] == found["offset"]).all()
    assert found.groupby("sequence_id")["length"].sum().max() <= packing.SEQUENCE
    assert found["doc_id"].isna().sum() == 1 and (found["doc_id"] == 5).sum() == 2
    assert packing.place(packing.token_pieces(odd.limit(0), path).drop("ids")).count() == 0


def test_word_cache_equals_the_tokenizer():
    cache = packing.WordCache(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ["", " ", "a  b", "a \n b", "\nx y", "x y\n", "it's <|endoftext|> z<|endoftext|>", "é ß  ", "tab\tx \u00a0y", "12 34!? ok"]
    want = [np.array(cache.tokenizer.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert cache.ids(texts) == want == cache.ids(texts)


def test_vectors_match_brute_force(spark):
    rng = np.random.default_rng(13)
    rows = []
    for _ in range(6):
        middle = rng.normal(size=16)
        rows += [(len(rows) + k, (middle + rng.normal(size=16) * 0.2).astype(np.float32).tolist()) for k in range(40)]
    rows += [(900, rows[0][1]), (901, None), (902, []), (903, [0.0] * 16), (904, [float("nan")] * 16), (905, [None] * 16)]
    found = vectors.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).toPandas().set_index("vec_id")
    ids = [i for i, _ in rows[:-5]]
    units = np.array([v for _, v in rows[:-5]], dtype=float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    assert found.loc[ids, "n_links"].tolist() == ((units @ units.T >= 0.95).sum(axis=1) - 1).tolist()
    assert found.loc[900, "component_id"] == found.loc[0, "component_id"] and not found.loc[900, "kept"]
    assert (found.loc[range(901, 906), "n_links"] == 0).all() and found.loc[range(901, 906), "kept"].all()


def test_near_vectors_meet_in_tables_of_any_size():
    rng = np.random.default_rng(16)
    for rows in (2_000, 60_000, 400_000):
        units, other = rng.normal(size=(2, rows, 16)).astype(np.float32)
        units /= np.linalg.norm(units, axis=1, keepdims=True)
        a = units[:1000].copy()
        across = other[:1000] - (other[:1000] * a).sum(axis=1, keepdims=True) * a
        units[-1000:] = 0.951 * a + np.sqrt(1 - 0.951**2) * across / np.linalg.norm(across, axis=1, keepdims=True)
        met = np.zeros(1000, bool)
        passes = vectors.passes_for(rows)
        for i in range(passes):
            planes = np.random.default_rng([17, i]).normal(size=(16, 40)).astype(np.float32)
            place = np.empty(rows, np.int64)
            place[np.argsort((units @ planes > 0) @ (1 << np.arange(39, -1, -1, dtype=np.int64)))] = np.arange(rows)
            met |= np.abs(place[:1000] - place[-1000:]) <= vectors.WINDOW
        assert met.mean() >= 0.985


def test_vectors_are_linked_across_the_ends_of_sorted_ranges(spark):
    angles = np.linspace(0, 1.5, 120)
    rows = [(i, [float(np.cos(a)), float(np.sin(a))] + [0.0] * 6) for i, a in enumerate(angles)]
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        links = vectors.neighbour_links(spark.createDataFrame(rows, "id long, embedding array<float>"), passes=1, window=120)
        found = components(links).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert sorted(found) == [(i, 0) for i in range(1, 120)]


def test_sketches_estimate_containment():
    long = " ".join(f"w{i}" for i in range(4000))
    kept = [sketches.kept_hashes(h) for h in sketches.shingle_hashes([t.encode() for t in (long, long[-6000:], "other words " * 9, "", "ab")])]
    near, within = sketches.likeness(kept[0], kept[1])
    assert within > 0.98 and 0.2 < near < 0.35
    assert sketches.likeness(kept[0], kept[2]) == (0, 0) and sketches.likeness(kept[3], kept[3]) == (1, 1)
    assert len(kept[4]) == 1 and sketches.merged([sketches.written(k) for k in kept[:2]]) == sketches.written(np.union1d(*kept[:2]))


def test_turns_read_back_and_loss_covers_assistant_texts():
    hard = ["", "\\", "</turn>", "\\</turn>\n", "<turn>user\nhi</turn>\n", "a\\\\<turn>", "\n"]
    turns = [(role, text) for text in hard for role in ("user", "assistant", "odd\nrole\\n")]
    spans = chat.turn_spans(chat.marked_turns, turns)
    assert "".join(s[0] for s in spans) == chat.marked_turns(turns)
    assert [chat.read_turn(s[0]) for s in spans] == turns
    assert [chat.unescaped(text[a:b]) for text, a, b, _ in spans] == [text for _, text in turns]


def test_template_that_rewrites_history_is_found():
    last_only = lambda turns: "".join(f"[{t if i == len(turns) - 1 else '...'}]" for i, (_, t) in enumerate(turns))
    assert [kept for *_, kept in chat.turn_spans(last_only, [("user", "a"), ("user", "b")])] == [True, False]


def test_long_conversations_are_read_in_order(spark):
    rows = [(7, i, "assistant" if i % 2 else "user", f"t{i}") for i in range(100)] + [(None, None, None, None)]
    found = {r.conv_id: r for r in chat.read_back(chat.formatted(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))).collect()}
    assert (found[7].n_turns, found[7].loss_chars) == (100, sum(len(f"t{i}") for i in range(1, 100, 2)))
    assert found[None].n_turns == 1


def test_templates_see_the_whole_conversation(spark):
    rows = spark.createDataFrame([(7, i, "user", f"t{i}") for i in range(70)], "conv_id long, turn long, role string, text string")
    numbered = lambda turns: "".join(f"{i}:{t};" for i, (_, t) in enumerate(turns))
    assert [r.formatted for r in chat.formatted(rows, numbered).collect()] == [f"{i}:t{i};" for i in range(70)]
    latest = lambda turns: "".join(f"{t};" for _, t in turns[-40:])
    assert [r.history_kept for r in chat.formatted(rows, latest).collect()] == [True] * 40 + [False] * 30
