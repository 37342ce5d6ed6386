"""Training samples hold rare and long texts, and every row gets its neighbour.  All texts are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from ridelake.llm import language, quality, sketches, toxicity
from ridelake.llm.following import with_next

PLAIN = ["house", "river", "garden", "window", "letter", "morning", "table", "paper", "street", "winter"]
RUSSIAN = ["дом", "река", "сад", "окно", "письмо", "утро", "стол", "бумага", "улица", "зима"]


def _text(rng, words, size):
    return " ".join(rng.choice(words) for _ in range(size))


def test_long_toxic_texts_teach(spark):
    rng = random.Random(1)
    docs = [(i, _text(rng, PLAIN, 40)) for i in range(200)]
    docs += [(200 + i, _text(rng, PLAIN, 1500) + " you utter blarghead " + _text(rng, PLAIN, 1500)) for i in range(60)]
    labels = spark.createDataFrame([(i, int(i >= 200)) for i in range(260)], "doc_id long, toxic int")
    model = toxicity.fit(spark.createDataFrame(docs, "doc_id long, text string"), labels)
    insulted, plain = model.scores([("you utter blarghead " + _text(rng, PLAIN, 30)).encode(), _text(rng, PLAIN, 30).encode()])
    assert insulted > 0.7 > plain


def test_long_and_rare_junk_teaches(spark):
    rng = random.Random(2)
    docs = [(i, _text(rng, PLAIN, 60), "web", "en", 400, "x", 1) for i in range(6000)]
    docs += [(9000 + i, "$$$ WIN!! " * 2500, "web", "en", 400, "x", 1) for i in range(12)]
    table = spark.createDataFrame(docs, "doc_id long, text string, source string, lang string, n_chars long, score string, _meta int")
    labels = spark.createDataFrame([(d[0], int(d[0] < 9000)) for d in docs], "doc_id long, quality int")
    model = quality.fit(table, labels)
    assert model.both is not None
    new = [(1, "$$$ WIN!! " * 30, "web", "en", 300, "x", 1), (2, _text(rng, PLAIN, 60), "web", "en", 400, "x", 1)]
    few = spark.createDataFrame(new, table.schema)
    scored = quality.scored_documents(few, model)
    assert {r.doc_id: r.keep for r in scored.collect()} == {1: False, 2: True}


def test_a_rare_language_is_learned(spark):
    rng = random.Random(3)
    english = spark.range(40_000).select(F.col("id").alias("doc_id"), F.concat(F.lit(_text(rng, PLAIN, 30) + " "), F.col("id").cast("string")).alias("text"), F.lit("en").alias("lang"))
    russian = spark.createDataFrame([(50_000 + i, _text(rng, RUSSIAN, 30), "ru") for i in range(3)], english.schema)
    model = language.fit(english.union(russian))
    assert model.languages == ["en", "ru"]
    assert model.predict([_text(rng, RUSSIAN, 20).encode(), _text(rng, PLAIN, 20).encode()])[0] == ["ru", "en"]


@pytest.mark.parametrize("base", [0, 1 << 60, -(1 << 62)])
def test_every_row_has_its_follower(spark, base):
    rng = random.Random(4)
    ids = [base + i for i in rng.sample(range(5000), 400)]
    rows = [(i, f"text {i}", "x", 1) for i in ids]
    found = with_next(spark.createDataFrame(rows, "doc_id long, text string, next string, range int").repartition(7)).collect()
    ids.sort()
    assert {r.doc_id: r.next for r in found} == {i: f"text {j}" for i, j in zip(ids, [*ids[1:], ids[0]], strict=True)}
    assert len(found) == 400


def test_followers_of_odd_rows(spark):
    kind = "doc_id long, text string"
    pairs = lambda rows: sorted((str(r.doc_id), r.text, r.next) for r in with_next(spark.createDataFrame(rows, kind)).collect())
    assert pairs([]) == []
    assert pairs([(5, None)]) == [("5", "", "")]
    assert pairs([(None, "a"), (2, "b"), (2, "b"), (3, "c")]) == [("2", "b", "b"), ("2", "b", "c"), ("3", "c", "a"), ("None", "a", "b")]


def test_likeness_follows_shared_shingles(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(4000)]
    text = _text(rng, words, 3000)
    half = " ".join(text.split()[:1500])
    rows = spark.createDataFrame([(1, text, text, half), (2, "", "", text)], "key long, text string, same string, part string")
    found = {r.key: r for r in sketches.compared(rows, "key", "text", {"same": "same", "part": "part"}).collect()}
    assert found[1].near_same == 1 and abs(found[1].near_part - 0.5) < 0.15
