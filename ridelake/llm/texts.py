"""Running numpy code over the texts of a DataFrame, one bounded slice at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

# Text bytes handed to one numpy step; a single longer text is a slice of its own.
SLICE_BYTES = 4 << 20
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_batches(df: DataFrame, run: Callable[[Iterator], Iterator], schema: StructType | str) -> DataFrame:
    """``mapInArrow`` with batches bounded by bytes as well as by rows, since texts can be long.

    A bound that the session already sets is left as it is.
    """
    if df.sparkSession.conf.get(_BATCH_BYTES, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES, str(SLICE_BYTES))
    return df.mapInArrow(run, schema)


def slices(batch: pa.RecordBatch, text: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts a batch between rows so that each part holds about ``most`` bytes of text."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0)
    ends = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < batch.num_rows:
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield batch.slice(at, to - at)
        at = to


def text_bytes(texts: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; a null text is empty."""
    return [t or b"" for t in texts.cast(pa.binary()).to_pylist()]


def words_in(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """All words in order, in ASCII lower case: the place of the text each stands in, and its place among the distinct words, which come last."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    flat = pc.list_flatten(lists)
    row = np.repeat(np.arange(len(texts)), pc.list_value_length(lists).to_numpy())
    # Space at either end of a text leaves an empty word there.
    real = pc.greater(pc.binary_length(flat), 0)
    words = flat.filter(real).dictionary_encode()
    return row[real.to_numpy(zero_copy_only=False)], words.indices.to_numpy().astype(np.int64), words.dictionary.cast(pa.binary())


def places(words: pa.Array, known: pa.Array) -> np.ndarray:
    """Where each of ``words`` is in ``known``; -1 for others."""
    return pc.fill_null(pc.index_in(words, value_set=known), -1).to_numpy().astype(np.int64)


def with_text_columns(
    df: DataFrame,
    text: str,
    new: list[StructField],
    make: Callable[[], Callable[[pa.Array], list]],
) -> DataFrame:
    """Replaces the column ``text`` by columns computed from it; other columns pass through.

    ``make`` runs once per task and returns the function that turns an Arrow
    array of texts into one value list or array per new column.
    """
    kept = [f for f in df.schema.fields if f.name != text]
    names = [f.name for f in kept] + [f.name for f in new]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        types = [arrow_type(f) for f in new]
        for batch in batches:
            for part in slices(batch, text):
                made = [pa.array(v, t) for v, t in zip(compute(part.column(text)), types, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(f.name) for f in kept] + made, names=names)

    return map_batches(df, run, StructType(kept + new))


def arrow_type(field: StructField) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(field.dataType)


def whole_rows(df: DataFrame, text: str) -> DataFrame:
    """Each row packed into a column ``row`` beside a copy of its text, so that new columns clash with none."""
    return df.select(F.struct(*[df[c] for c in df.columns]).alias("row"), df[text].alias("text"))


def fold(key: Column, folds: int) -> Column:
    """A stable fold number of a key, from the CRC-32 of its text."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit(""))) % folds


def within_bytes(df: DataFrame, most: int, *groups: str) -> DataFrame:
    """Per group, the shortest texts that hold ``most`` bytes together, and one text at least.

    For samples of a bounded number of rows: each group is sorted in one task.
    """
    order = Window.partitionBy(*groups).orderBy(F.octet_length("text"), "text")
    rows = df.withColumns({"_upto": F.sum(F.octet_length("text")).over(order.rowsBetween(Window.unboundedPreceding, 0)), "_nth": F.row_number().over(order)})
    return rows.filter((F.col("_upto") <= most) | (F.col("_nth") == 1)).drop("_upto", "_nth")


def sample_rows(df: DataFrame, key: str, most: int) -> DataFrame:
    """At most ``most`` rows, the same ones on every run: those whose key hashes lowest.

    Every partition would offer that many rows to the final choice.  A limit on
    the hash, taken from the row count, leaves about four times ``most`` rows
    to choose from however many partitions there are.
    """
    share = min(1.0, 4 * most / max(1, df.count()))
    limit = min((1 << 63) - 1, int(share * (1 << 64)) - (1 << 63))
    return df.filter(F.xxhash64(key) <= F.lit(limit)).orderBy(F.xxhash64(key), key).limit(most)
