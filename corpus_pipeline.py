"""From raw documents to packed training sequences.

Each stage works on everything that the stage before kept:

1. ``languages`` drops documents without a recognisable language and names the
   language where it was missing.
2. ``quality`` drops junk.
3. ``near_duplicates`` keeps one document of each near-duplicate group.
4. ``sequences`` packs what is left into sequences of tokens.

``run`` applies them to the table ``documents`` of a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm import language, packing, quality, simhash
from ridelake.llm.components import staged
from ridelake.llm.texts import whole_rows
from ridelake.session import table_path


def languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that are null or hold no letter; other columns stay, a missing ``lang`` is filled.

    Where no document names its language, none can be learned and ``lang`` stays missing.
    """
    model = language.fit(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = language.predict_languages(whole_rows(docs, "text"), model)
    kept = found.filter(F.col("lang_pred") != language.UNKNOWN)
    named = F.col("row").withField("lang", F.coalesce("row.lang", "lang_pred"))
    return kept.select(named.alias("row")).select("row.*")


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    model = quality.fit(docs, spark.read.parquet(table_path(data_dir, "labels")))
    scored = quality.with_quality(whole_rows(docs, "text"), model, F.col("row.source"), F.col("row.lang"), F.col("row.n_chars"))
    return scored.filter(F.col("score") >= quality.KEEP_FROM).select("row.*")


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each near-duplicate group, the one with the smallest id.

    Rows are told apart by id and text, so different texts under one id are
    different documents.  Rows without an id come last in their group.
    """
    identity = F.struct(F.col("row.doc_id").isNull().alias("unnamed"), F.col("row.doc_id").alias("doc_id"), F.xxhash64("text").alias("text"))
    rows = whole_rows(docs, "text").withColumn("identity", identity)
    found = simhash.groups(rows.select("identity", "text"), "identity")
    kept = found.filter("identity = component_id").select("identity")
    return rows.select("identity", "row").join(kept, "identity", "left_semi").dropDuplicates(["identity"]).select("row.*")


def sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences."""
    return packing.packed(docs)


STAGES = [
    ("languages", languages),
    ("quality", good_quality),
    ("near_duplicates", near_duplicates),
    ("sequences", sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of ``data_dir``; what a stage returns is stored for the next one."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, data_dir), name)
    return STAGES[-1][1](spark, docs, data_dir)
