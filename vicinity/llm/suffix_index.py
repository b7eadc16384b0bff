"""Cut byte strings of ``LENGTH`` bytes that occur more than once in a corpus.

Only places around an anchor are looked at. An anchor is the start of the
smallest-hashed ``GRAM``-byte string among ``WINDOW`` neighbours, so equal strings
of ``LENGTH`` bytes have their anchor at the same place. Anchors whose string
occurs once cannot lie in a repeated string and are dropped. For the others,
the stretch of text with all starts that belong to the anchor is kept, equal
stretches once.

The stretches of an anchor meet in one task, where a logarithmic family of
suffix arrays finds repeats: each new batch gets a suffix array, is scanned
against the existing levels, and levels of equal size merge. Suffixes are
ordered by their first eight bytes and then by a 64-bit fingerprint of the first
``LENGTH`` bytes, since only equality over that length counts. Anchors with more
than ``CROWDED`` different stretches would outgrow a task; their suffixes are
counted in a distributed aggregation by the same keys.

Texts count as UTF-8 bytes, null as empty. ``doc_id`` names a document: of rows
that repeat one, that with the smallest text counts, and the others neither repeat
anything nor give a row. Rows without a ``doc_id`` are left out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vicinity.llm.batches import one_row_per_id
from vicinity.llm.words import mix
from vicinity.operators.joins import splittable_join
from vicinity.sources.storage import new_dir

LENGTH = 200
WINDOW = 128
GRAM = LENGTH - WINDOW + 1
BATCH = 4096
CROWDED = 100_000
_BASE = 0x9E3779B97F4A7C15
_BYTES = mix(np.arange(1, 257, dtype=np.uint64))
_PLACE_BITS = np.uint64(24)
CHUNK_BYTES = 1 << 20


def rolling(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of the ``length`` bytes from each place on, built by doubling."""
    total, done = np.zeros(len(data), dtype=np.uint64), 0
    power, size = _BYTES[data], 1
    while True:
        if length & size:
            # Put the next ``size`` bytes after those hashed so far.
            shifted = power[done:]
            total = total[: len(shifted)] * np.uint64(pow(_BASE, size, 1 << 64)) + shifted
            done += size
        if done == length:
            return mix(total)
        power = power[:-size] * np.uint64(pow(_BASE, size, 1 << 64)) + power[size:]
        size *= 2


def anchored_starts(data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``(first, last, gram)`` arrays: the starts of ``LENGTH``-byte strings from
    ``first`` to ``last`` share an anchor whose string has the hash ``gram``."""
    for begin in range(0, max(len(data) - LENGTH + 1, 0), CHUNK_BYTES):
        part = data[begin : begin + CHUNK_BYTES + LENGTH - 1]
        grams = rolling(part, GRAM)
        least = (grams >> _PLACE_BITS << _PLACE_BITS) | np.arange(len(grams), dtype=np.uint64)
        size = 1
        while size < WINDOW:
            least = np.minimum(least[:-size], least[size:])
            size *= 2
        place = (least & np.uint64((1 << int(_PLACE_BITS)) - 1)).astype(np.int64)
        first = np.flatnonzero(np.diff(place, prepend=-1))
        last = np.append(first[1:], len(place)) - 1
        yield begin + first, begin + last, grams[place[first]]


def suffix_keys(stretches: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The 16-byte sort keys of all suffixes of at least ``LENGTH`` bytes, and the number per stretch."""
    data = np.frombuffer(b"".join(stretches), dtype=np.uint8)
    sizes = np.array([len(s) for s in stretches], dtype=np.int64)
    counts = np.maximum(sizes - LENGTH + 1, 0)
    inside = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    at = np.repeat(np.cumsum(sizes) - sizes, counts) + inside
    keys = np.empty((len(at), 2), dtype=">u8")
    keys[:, 0] = np.lib.stride_tricks.sliding_window_view(data, 8)[at].copy().view(">u8")[:, 0]
    keys[:, 1] = rolling(data, LENGTH)[at]
    return keys.view("S16")[:, 0], counts


@dataclass
class Level:
    """A suffix array: keys in order, and the number of the suffix each belongs to."""

    keys: np.ndarray
    suffixes: np.ndarray


class SuffixFamily:
    """Suffix arrays of doubling sizes over all batches so far, and which suffixes repeat."""

    def __init__(self) -> None:
        self.levels: list[Level] = []
        self.repeated = np.zeros(0, dtype=bool)

    def add(self, keys: np.ndarray) -> None:
        base = len(self.repeated)
        self.repeated = np.append(self.repeated, np.zeros(len(keys), dtype=bool))
        order = np.argsort(keys, kind="stable")
        level = Level(keys[order], base + order)
        equal = level.keys[1:] == level.keys[:-1]
        self.repeated[level.suffixes[1:][equal]] = True
        self.repeated[level.suffixes[:-1][equal]] = True
        # One suffix stands for all equal ones; the others are known to repeat.
        once = np.append(True, ~equal)[: len(level.keys)]
        level = Level(level.keys[once], level.suffixes[once])
        for older in self.levels:
            at = np.minimum(np.searchsorted(older.keys, level.keys), len(older.keys) - 1)
            same = older.keys[at] == level.keys
            self.repeated[level.suffixes[same]] = True
            self.repeated[older.suffixes[at[same]]] = True
            level = Level(level.keys[~same], level.suffixes[~same])
        if len(level.keys):
            self.levels.append(level)
        while len(self.levels) > 1 and len(self.levels[-2].keys) <= 2 * len(self.levels[-1].keys):
            small, large = self.levels.pop(), self.levels.pop()
            keys = np.concatenate((large.keys, small.keys))
            order = np.argsort(keys, kind="stable")
            self.levels.append(Level(keys[order], np.concatenate((large.suffixes, small.suffixes))[order]))


def covered(starts: np.ndarray) -> list[tuple[int, int]]:
    """The maximal runs of bytes covered by ``LENGTH``-byte strings at ``starts`` (ascending)."""
    if not len(starts):
        return []
    gap = np.flatnonzero(np.diff(starts) > LENGTH)
    first = starts[np.append(0, gap + 1)]
    last = starts[np.append(gap, len(starts) - 1)] + LENGTH
    return list(zip(first.tolist(), last.tolist(), strict=True))


def _raw(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)


def repeated_anchors(documents: DataFrame) -> DataFrame:
    """``(doc_id, grams)``: per document, the anchor strings that occur at more than one place."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.concatenate([g for _, _, g in anchored_starts(_raw(t))] or [np.zeros(0, np.uint64)]) for t in batch.column("text").to_pylist()]
            owner = np.repeat(np.arange(batch.num_rows), [len(g) for g in found])
            grams = pa.array(np.concatenate(found).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(owner)), grams], names=["doc_id", "gram"])

    anchors = documents.mapInArrow(run, "doc_id bigint, gram bigint")
    shared = anchors.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("gram")
    return splittable_join(anchors, shared, ["gram"]).groupBy("doc_id").agg(F.collect_set("gram").alias("grams"))


def stretches(documents: DataFrame, anchors: DataFrame) -> DataFrame:
    """``(doc_id, at, gram, key, stretch)``: the bytes around each repeated anchor and their digest."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, grams in zip(*batch.columns, strict=True):
                data, wanted = _raw(text.as_py()), np.asarray(grams.as_py(), dtype=np.int64).view(np.uint64)
                whole = data.tobytes()
                for first, last, gram in anchored_starts(data):
                    keep = np.isin(gram, wanted)
                    parts = [whole[a : b + LENGTH] for a, b in zip(first[keep].tolist(), last[keep].tolist(), strict=True)]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([doc.as_py()] * len(parts), pa.int64()),
                            pa.array(first[keep]),
                            pa.array(gram[keep].view(np.int64)),
                            pa.array([hashlib.blake2b(p, digest_size=12).digest() for p in parts], pa.binary()),
                            pa.array(parts, pa.binary()),
                        ],
                        names=["doc_id", "at", "gram", "key", "stretch"],
                    )

    joined = documents.join(anchors, "doc_id").select("doc_id", "text", "grams")
    return joined.mapInArrow(run, "doc_id bigint, at bigint, gram bigint, key binary, stretch binary")


_RUNS = "key binary, runs array<struct<first: bigint, last: bigint>>"


def runs_by_family(different: DataFrame) -> DataFrame:
    """``(key, runs)``: the repeated bytes of each stretch, found by suffix arrays in the task of its anchor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        family, names, counts = SuffixFamily(), [], []
        for batch in batches:
            for part in (batch.slice(i, BATCH) for i in range(0, batch.num_rows, BATCH)):
                keys, sizes = suffix_keys(part.column("stretch").to_pylist())
                family.add(keys)
                names.extend(part.column("key").to_pylist())
                counts.append(sizes)
        ends = np.cumsum(np.concatenate(counts)) if counts else []
        hits = np.flatnonzero(family.repeated)
        bounds = np.searchsorted(hits, np.concatenate(([0], ends)))
        rows = []
        for i, name in enumerate(names):
            if bounds[i] < bounds[i + 1]:
                starts = hits[bounds[i] : bounds[i + 1]] - (ends[i - 1] if i else 0)
                rows.append({"key": name, "runs": [{"first": a, "last": b} for a, b in covered(starts)]})
        pair = pa.struct([("first", pa.int64()), ("last", pa.int64())])
        yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([("key", pa.binary()), ("runs", pa.list_(pair))]))

    return different.select("gram", "key", "stretch").repartition("gram").mapInArrow(run, _RUNS)


def runs_by_count(different: DataFrame) -> DataFrame:
    """Like :func:`runs_by_family`, with one row per suffix, for anchors that are too crowded for one task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, BATCH) for i in range(0, batch.num_rows, BATCH)):
                keys, sizes = suffix_keys(part.column("stretch").to_pylist())
                owner = np.repeat(np.arange(part.num_rows), sizes)
                first = np.arange(len(keys)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                suffixes = pa.Array.from_buffers(pa.binary(16), len(keys), [None, pa.py_buffer(keys.tobytes())]).cast(pa.binary())
                yield pa.RecordBatch.from_arrays([part.column("key").take(pa.array(owner)), pa.array(first), suffixes], names=["key", "first", "suffix"])

    suffixes = different.select("key", "stretch").mapInArrow(run, "key binary, first bigint, suffix binary")
    shared = suffixes.groupBy("suffix").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("suffix")
    hit = F.struct("first", (F.col("first") + LENGTH).alias("last"))
    return splittable_join(suffixes, shared, ["suffix"]).groupBy("key").agg(F.collect_list(hit).alias("runs"))


def repeated_runs(documents: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """``(doc_id, runs)``: byte ranges of each document, in any order and overlapping,
    that are covered by strings of ``LENGTH`` bytes with more than one occurrence."""
    spark = documents.sparkSession
    path = new_dir(spark, "stretches")
    stretches(documents, repeated_anchors(documents)).write.option("compression", "zstd").parquet(path)
    places = spark.read.parquet(path)
    different = places.groupBy("key").agg(F.first("gram").alias("gram"), F.first("stretch").alias("stretch"), F.count(F.lit(1)).alias("n"))
    different_path = new_dir(spark, "different-stretches")
    different.write.option("compression", "zstd").parquet(different_path)
    different = spark.read.parquet(different_path)
    copied = different.where("n > 1").select("key", F.array(F.struct(F.lit(0).cast("bigint").alias("first"), F.octet_length("stretch").cast("bigint").alias("last"))).alias("runs"))
    sizes = different.groupBy("gram").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1")
    dealt = splittable_join(different, sizes, ["gram"])
    found = copied.unionByName(runs_by_family(dealt.where(F.col("texts") <= crowded)))
    if not sizes.where(F.col("texts") > crowded).isEmpty():
        found = found.unionByName(runs_by_count(dealt.where(F.col("texts") > crowded)))
    moved = F.transform("runs", lambda r: F.struct((r["first"] + F.col("at")).alias("first"), (r["last"] + F.col("at")).alias("last")))
    return splittable_join(places.select("doc_id", "at", "key"), found, ["key"]).groupBy("doc_id").agg(F.flatten(F.collect_list(moved)).alias("runs"))


def without_repeats(documents: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)``: each document's bytes
    without those that a repeated string covers, and how much was cut."""
    named = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").where("doc_id is not null")
    documents = one_row_per_id(named, "doc_id", "text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text, runs in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                data = _raw(text).tobytes()
                kept, at, removed, spans = [], 0, 0, 0
                for first, last in sorted((r["first"], r["last"]) for r in runs or []):
                    if first > at or not spans:
                        kept.append(data[at:first])
                        spans += 1
                        at = first
                    if last > at:
                        removed += last - at
                        at = last
                kept.append(data[at:])
                rows.append((doc, len(data), removed, spans, b"".join(kept)))
            types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
            columns = zip(*rows, strict=True) if rows else ([],) * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    joined = documents.join(repeated_runs(documents, crowded), "doc_id", "left").select("doc_id", "text", "runs")
    return joined.mapInArrow(cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
