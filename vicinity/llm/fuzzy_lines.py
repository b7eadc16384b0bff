"""Remove lines that other lines repeat, exactly or nearly, across all documents.

A line's set is its overlapping runs of ``SHINGLE_CHARS`` characters. Lines are
shuffled on the hashes of their MinHash bands, and those that share one form
candidate groups. Within a group all lines are compared on their full sets, a
large group in pairs of blocks of bounded size. Union-find joins the pairs that
hold, and of each component the line stays that comes first by ``doc_id`` and place.

Signatures and comparisons run on numpy arrays inside tasks; the rest is
DataFrame expressions. Blank lines always stay. Null texts stay null. Rows that
repeat a ``doc_id`` are taken for copies of one document, and rows without one
stay as they are. Lines are named by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vicinity.llm.ngram_join import choose_bands, verified_links
from vicinity.llm.words import SIMILAR, mix
from vicinity.operators.graph import connected_components
from vicinity.operators.joins import splittable_join
from vicinity.sources.storage import checkpointed

SHINGLE_CHARS = 8
RECALL = 0.995
MAX_HASHES = 48
CHUNK_LINES = 512
#: Up to this many rows of a few numbers are sent to every task, so that no other rows are shuffled for them.
BROADCAST_ROWS = 2_500_000
#: Bare line hashes are smaller still.
BROADCAST_IDS = 5_000_000
#: So are the numbers of the lines to cut, up to this size, before whole documents are shuffled for them.
BROADCAST_BYTES = 128 * 1024 * 1024
_BASE = 0x9E3779B97F4A7C15


def character_runs(lines: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of ``SHINGLE_CHARS`` characters of each line in order, and where each line's runs end.

    A shorter line is one run, filled up with zero characters.
    """
    filled = [(line or "").ljust(SHINGLE_CHARS, "\0") for line in lines]
    run = np.frombuffer("".join(filled).encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)
    width = 1
    while width < SHINGLE_CHARS:
        run = run[:-width] * np.uint64(pow(_BASE, width, 1 << 64)) + run[width:]
        width *= 2
    lengths = np.array([len(line) for line in filled], dtype=np.int64)
    # Runs that start in a line's last characters would reach into the next line.
    inside = np.ones(len(run), dtype=bool)
    borders = np.cumsum(lengths)[:-1]
    inside[(borders[:, None] - np.arange(1, SHINGLE_CHARS)).ravel()] = False
    return mix(run[inside]), np.cumsum(lengths - SHINGLE_CHARS + 1)


def band_keys(lines: list[str], bands: int, rows: int) -> np.ndarray:
    """One row of band hashes per line. The smallest values are taken on 32 bits, which halves the work."""
    odd = np.random.Generator(np.random.PCG64(5)).integers(0, 1 << 31, bands * rows, dtype=np.uint32)
    odd = odd * np.uint32(2) + np.uint32(1)
    out = np.zeros((len(lines), bands), dtype=np.uint64)
    for first in range(0, len(lines), CHUNK_LINES):
        hashes, ends = character_runs(lines[first : first + CHUNK_LINES])
        low = hashes.astype(np.uint32)
        starts = np.concatenate(([0], ends[:-1]))
        part = out[first : first + CHUNK_LINES]
        for k, multiplier in enumerate(odd):
            minima = np.minimum.reduceat(low * multiplier, starts)
            part[:, k // rows] = mix((part[:, k // rows] ^ minima) * np.uint64(_BASE) + np.uint64(k + 1))
    return out


def lines_of(documents: DataFrame) -> DataFrame:
    """``(doc_id, line_no, id, line)`` of the lines that are not blank."""
    lines = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    return lines.where(F.col("doc_id").isNotNull() & F.col("line").rlike("\\S")).withColumn("id", F.xxhash64("line"))


def _short(rows: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """``rows``, stored, and to be sent to every task if there are few of them."""
    rows = checkpointed(rows)
    return F.broadcast(rows) if rows.count() <= most else rows


def candidate_groups(lines: DataFrame, bands: int, rows: int) -> DataFrame:
    """``(id, component)`` of different lines that are linked by shared band hashes.

    Equal lines are dropped by ``id`` once they are signed, so no text is shuffled, and the band hashes are shuffled once.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = band_keys(batch.column("line").to_pylist(), bands, rows)
            offsets = pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * bands)
            lists = pa.ListArray.from_arrays(offsets, pa.array(keys.ravel().view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("id"), lists], names=["id", "keys"])

    signed = lines.select("id", "line").mapInArrow(run, "id bigint, keys array<bigint>").dropDuplicates(["id"])
    keys = signed.select("id", F.explode("keys").alias("key"))
    hubs = keys.withColumn("hub", F.min("id").over(Window.partitionBy("key"))).where("id <> hub")
    links = hubs.select(F.col("hub").alias("a"), F.col("id").alias("b"))
    return connected_components(links.distinct())


def similar_lines(lines: DataFrame, similarity: float = SIMILAR) -> DataFrame:
    """``(a, b)`` ids of different lines that chains of similar shingle sets connect; their components are whole.

    Equal lines are compared once.
    """
    groups = checkpointed(candidate_groups(lines, *choose_bands(similarity, RECALL, MAX_HASHES)))
    candidates = lines.select("id", "line").join(_short(groups.select("id"), BROADCAST_IDS), "id").dropDuplicates(["id"])
    texts = candidates.select(F.col("id").alias("doc_id"), F.col("line").alias("text"))
    return verified_links(texts, groups, similarity, character_runs).select(F.col("root").alias("a"), F.col("id").alias("b"))


def repeated_lines(documents: DataFrame, similarity: float = SIMILAR) -> DataFrame:
    """``(doc_id, line_no)``: the places of the lines to remove."""
    lines = lines_of(documents)
    classes = connected_components(similar_lines(lines, similarity))
    places = splittable_join(lines.select("id", "doc_id", "line_no"), _short(classes), ["id"], "left").select(
        F.coalesce("component", "id").alias("class"), "doc_id", "line_no"
    )
    first = places.groupBy("class").agg(F.min(F.struct("doc_id", "line_no")).alias("first"), F.count(F.lit(1)).alias("n"))
    repeated = splittable_join(places, _short(first.where("n > 1").drop("n")), ["class"])
    return repeated.where(F.struct("doc_id", "line_no") != F.col("first")).select("doc_id", "line_no")


def without_repeated_lines(documents: DataFrame, similarity: float = SIMILAR) -> DataFrame:
    """``documents`` with repeated lines cut from ``text``, and the column
    ``lines_removed``; other columns and the number of rows are unchanged."""
    places = repeated_lines(documents, similarity)
    surplus = checkpointed(places.groupBy("doc_id").agg(F.collect_set("line_no").alias("line_nos")))
    # A row takes 48 bytes and 4 for each line number.
    size = surplus.agg(F.sum(48 + 4 * F.size("line_nos"))).first()[0] or 0
    if size <= BROADCAST_BYTES:
        surplus = F.broadcast(surplus)
    # The document travels as one column, so none of its columns can clash with those added here.
    whole = documents.select(F.struct("*").alias("document"), F.col("doc_id").cast("bigint").alias("doc_id"))
    joined = whole.join(surplus, "doc_id", "left")
    text = F.col("document").getField("text")
    lines = F.split(text, "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "line_nos")
    shorter = F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")
    changed = {"text": F.when(F.col("line_nos").isNull(), text).otherwise(shorter)}
    columns = [changed.get(c, F.col("document").getField(c)).alias(c) for c in documents.columns if c.lower() != "lines_removed"]
    return joined.select(*columns, F.coalesce(F.size("line_nos"), F.lit(0)).alias("lines_removed"))
