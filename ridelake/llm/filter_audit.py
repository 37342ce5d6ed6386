"""How text filters overlap, and what each removes wherever it stands in the chain.

Every document gets one bit per filter that it fails, so each part of the corpus
shrinks to at most 32 cells: how many documents fail exactly those filters.  A
Gray-code walk then visits all 32 sets of active filters, each one toggle from
the last.  Every cell counts how many active filters it fails; when a toggle
takes the count to or from zero, the cell leaves or joins the running survivors.
What a filter removes at a step of any order is the difference of two of the 32
stored states.

Defined results: a null text is empty and a null source is the part ``""``.  A
document without an id never counts as a copy, and one without a label counts as
neither good nor toxic.  An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.session import table_path

FILTERS = "ABCDE"
_SPACE = r"[\x20\x09-\x0D]+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_STATES = 1 << len(FILTERS)
_COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
_ROW = "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in _COUNTS)


def text_failures(text: Column) -> Column:
    """Bits of the filters that look at one text: few words (A), repeated words (B), capitals (C), marks (D)."""
    words = F.array_remove(F.split(text, _SPACE), "")
    capitals = F.length(text) - F.length(F.translate(text, _UPPER, ""))
    fails = [
        F.size(words) < 50,
        100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        100 * capitals > 5 * F.length(text),
        text.rlike("[#$%&*|]"),
    ]
    return sum((F.when(f, 1 << i).otherwise(0) for i, f in enumerate(fails)), F.lit(0))


def failure_cells(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, cells): per part, how many documents fail each exact set of filters, all, good and toxic ones."""
    text = F.coalesce("text", F.lit(""))
    docs = documents.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), text_failures(text).alias("fails"), F.sha2(text, 256).alias("digest"))
    # The first document of each text is found by id and digest together, so
    # the many copies of one text do not meet in one task.
    first = docs.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).select("doc_id", "digest", F.lit(True).alias("first"))
    known = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    rows = docs.join(first, ["doc_id", "digest"], "left").join(known, "doc_id", "left")
    copy = F.col("first").isNull() & F.col("doc_id").isNotNull()
    fails = F.col("fails") + F.when(copy, 1 << FILTERS.index("E")).otherwise(0)
    cells = rows.groupBy("part", fails.alias("fails")).agg(F.count("*").alias("all"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    return cells.groupBy("part").agg(F.collect_list(F.struct("fails", "all", "good", "toxic")).alias("cells"))


def survivors(cells: np.ndarray) -> np.ndarray:
    """Documents left under each set of active filters, by the set's bits; ``cells`` has a row per exact set of failures."""
    states = np.zeros_like(cells)
    active, running = 0, cells.sum(axis=0)
    failing = np.zeros(len(cells), int)
    sets = np.arange(len(cells))
    states[0] = running
    for step in range(1, len(cells)):
        toggled = step & -step
        active ^= toggled
        touched = (sets & toggled) > 0
        if active & toggled:
            running = running - cells[touched & (failing == 0)].sum(axis=0)
            failing[touched] += 1
        else:
            failing[touched] -= 1
            running = running + cells[touched & (failing == 0)].sum(axis=0)
        states[active] = running
    return states


def order_steps(cells: np.ndarray) -> list[tuple]:
    """(order, step, counts...) of every step of every order of the filters, for one part."""
    states = survivors(cells)
    sets = np.arange(_STATES)
    failing = [int(cells[(sets >> i) & 1 == 1, 0].sum()) for i in range(len(FILTERS))]
    steps, shares = [], np.zeros(len(FILTERS), int)
    for order in permutations(range(len(FILTERS))):
        active = 0
        for at, i in enumerate(order, 1):
            lost = states[active] - states[active | 1 << i]
            active |= 1 << i
            shares[i] += lost[0]
            steps.append((order, at, i, int(states[active][0]), lost))
    name = lambda order: "".join(FILTERS[i] for i in order)
    return [
        (name(order), at, kept, int(lost[0]), failing[i] - int(lost[0]), int(cells[1 << i, 0]), int(lost[1]), int(lost[2]), int(shares[i]))
        for order, at, i, kept, lost in steps
    ]


def interactions(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter keeps and removes in each part, at each step of all orders."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, found in zip(*(batch.column(c).to_pylist() for c in ("part", "cells")), strict=True):
                cells = np.zeros((_STATES, 3), int)
                for c in found:
                    cells[c["fails"]] = c["all"], c["good"], c["toxic"]
                order, step, *counts = zip(*order_steps(cells), strict=True)
                columns = [pa.array([part] * len(order), pa.string()), pa.array(order), pa.array(step, pa.int32()), *(pa.array(c, pa.int64()) for c in counts)]
                yield pa.RecordBatch.from_arrays(columns, names=["part", "filter_order", "step", *_COUNTS])

    return failure_cells(documents, labels).mapInArrow(run, _ROW)


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of the five filters over all stored documents, by source."""
    return interactions(*(spark.read.parquet(table_path(data_dir, t)) for t in ("documents", "labels")))
