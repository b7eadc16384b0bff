"""Run a numpy function over the texts of a DataFrame, a bounded number of characters at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vicinity.sources.storage import checkpointed

#: Rows are taken in runs of about this many bytes of text, however many rows Spark sends at once.
RUN_BYTES = 2_000_000


def runs(batch: pa.RecordBatch, text: int) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in runs of about ``RUN_BYTES`` of the text in column ``text``."""
    sizes = pc.binary_length(batch.column(text)).fill_null(0).to_numpy(zero_copy_only=False)
    number = np.cumsum(sizes, dtype=np.int64) // RUN_BYTES
    starts = np.flatnonzero(np.diff(number, prepend=-1))
    for start, end in zip(starts, [*starts, batch.num_rows][1:], strict=False):
        yield batch.slice(start, end - start)


def add_columns(
    docs: DataFrame, text: str, columns: str, compute: Callable[[list[str | None]], dict[str, object]]
) -> DataFrame:
    """``docs`` with the columns that ``compute`` derives from a run of texts.

    ``columns`` is a DDL string. Columns of ``docs`` that have one of the new
    names (in any letter case) are replaced.
    """
    added = T.StructType.fromDDL(columns)
    names = {f.name.lower() for f in added}
    other = [c for c in docs.columns if c.lower() not in names and c != text]
    # Columns travel by place, so no name can clash with another.
    source = docs.select(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate([*other, text])])
    keep_text = text.lower() not in names
    fields = [docs.schema[c] for c in other]
    if keep_text:
        fields.append(T.StructField(text, T.StringType()))
    schema = T.StructType([*fields, *added])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in runs(whole, len(other))):
            texts = batch.column(len(other))
            found = compute(texts.to_pylist())
            kept = [batch.column(i) for i in range(len(other))] + ([texts] if keep_text else [])
            made = [found[f.name] for f in added]
            made = [m if isinstance(m, (pa.Array, pa.ChunkedArray)) else pa.array(m) for m in made]
            yield pa.RecordBatch.from_arrays([*kept, *made], names=[f.name for f in schema])

    return source.mapInArrow(run, schema)


def keep_rows(docs: DataFrame, text: str, test: Callable[[list[str | None]], object]) -> DataFrame:
    """The rows of ``docs`` for whose texts ``test`` returns true, columns unchanged."""
    at = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in runs(whole, at)):
            yield batch.filter(pa.array(test(batch.column(at).to_pylist()), pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def one_row_per_id(table: DataFrame, key: str, value: str) -> DataFrame:
    """``table`` of the columns ``key`` and ``value``; of rows that repeat a key, the one with the smallest value.

    Only repeated rows are shuffled by their key, since most tables have none.
    A null value is taken only if there is no other.
    """
    repeated = checkpointed(table.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(key))
    if repeated.isEmpty():
        return table
    once = table.join(repeated, key, "left_anti").select(key, value)
    return once.unionByName(table.join(repeated, key, "left_semi").groupBy(key).agg(F.min(value).alias(value)))
