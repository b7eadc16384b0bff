"""Find short test items inside long documents: MinHash containment search by size.

Items are put into size classes of up to 8, 16, 32, ... word shingles. For
each class a document is covered by overlapping windows of one and a half times
the class size, so that an item that stands in the document has a Jaccard
similarity of at least a quarter with one of the windows, however long the
document is. Windows that share a MinHash value with an item are candidates;
each candidate is then checked exactly: the share of the item's distinct
shingles that the document holds.

Items are taken in blocks of bounded size, and each block is held against all
documents in one pass without a shuffle. Items and documents of fewer than five
words have one shingle of all their words. Null, empty and wordless texts match nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vicinity.llm.batches import keep_rows
from vicinity.llm.words import SHINGLE_WORDS, SIMILAR, shingle_hashes

#: Chance of missing a window at similarity 0.25 is 0.75 ** HASHES, below one in a thousand.
HASHES = 25
BLOCK_CHARS = 4_000_000
CHUNK_CHARS = 2_000_000
_FILTER_BITS = 20
_ODD = np.random.Generator(np.random.PCG64(9)).integers(0, 1 << 63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _chunks(texts: list[str | None]) -> Iterator[tuple[int, list[str | None]]]:
    """Runs of texts of about ``CHUNK_CHARS`` characters, with the index of their first text."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= CHUNK_CHARS:
            yield first, texts[first : i + 1]
            first, size = i + 1, 0
    if first < len(texts):
        yield first, texts[first:]


def _halved(minima: np.ndarray) -> np.ndarray:
    if len(minima) % 2:
        minima = np.append(minima, minima[-1])
    return np.minimum(minima[0::2], minima[1::2])


@dataclass
class ItemBlock:
    """The MinHash signatures of some items by size class, and their shingle sets."""

    texts: list[str | None]
    threshold: float = SIMILAR
    shingles: list[np.ndarray] = field(init=False)
    #: Half of the class size -> (items of that class, their signatures).
    classes: dict[int, tuple[np.ndarray, np.ndarray]] = field(init=False)

    def __post_init__(self) -> None:
        hashes, ends = shingle_hashes(self.texts)
        self.shingles = [np.unique(part) for part in np.split(hashes, ends[:-1])] if self.texts else []
        halves = np.array([max(4, 1 << max(int(len(s) - 1).bit_length() - 1, 0)) for s in self.shingles], dtype=int)
        filled = np.array([len(s) > 0 for s in self.shingles], dtype=bool)
        self.classes = {}
        for half in np.unique(halves[filled]):
            items = np.flatnonzero(filled & (halves == half))
            signatures = np.array([[(self.shingles[i] * odd).min() for odd in _ODD] for i in items])
            self.classes[int(half)] = (items, signatures)

    def _candidates(self, hashes: np.ndarray, ends: np.ndarray) -> set[tuple[int, int]]:
        """(text, item) pairs of which a window and the item share a MinHash value."""
        found: set[tuple[int, int]] = set()
        tables = {}
        for half, (_, signatures) in self.classes.items():
            table = np.zeros((HASHES, 1 << _FILTER_BITS), dtype=bool)
            for k in range(HASHES):
                table[k, signatures[:, k] >> np.uint64(64 - _FILTER_BITS)] = True
            tables[half] = table
        for k, odd in enumerate(_ODD):
            unit, minima = 1, hashes * odd
            while unit < max(self.classes):
                unit, minima = unit * 2, _halved(minima)
                if unit not in self.classes:
                    continue
                windows = minima.copy()
                windows[:-1] = np.minimum(windows[:-1], minima[1:])
                windows[:-2] = np.minimum(windows[:-2], minima[2:])
                likely = np.flatnonzero(tables[unit][k][windows >> np.uint64(64 - _FILTER_BITS)])
                items, signatures = self.classes[unit]
                order = np.argsort(signatures[:, k])
                ranked = signatures[order, k]
                low = np.searchsorted(ranked, windows[likely], side="left")
                high = np.searchsorted(ranked, windows[likely], side="right")
                for window, a, b in zip(likely[low < high], low[low < high], high[low < high], strict=True):
                    # Windows run over the flat array, so one may touch several short texts.
                    first = np.searchsorted(ends, window * unit, side="right")
                    last = np.searchsorted(ends, min((window + 3) * unit, len(hashes)) - 1, side="right")
                    found.update((t, int(items[i])) for t in range(first, last + 1) for i in order[a:b])
        return found

    def matches(self, texts: list[str | None]) -> list[tuple[int, int, float]]:
        """``(text, item, containment)`` for each item that a text contains."""
        out = []
        if not self.classes:
            return out
        for offset, chunk in _chunks(texts):
            hashes, ends = shingle_hashes(chunk)
            if not len(hashes):
                continue
            held, held_of = np.zeros(0, np.uint64), -1
            for text, item in sorted(self._candidates(hashes, ends)):
                if text != held_of:
                    held_of = text
                    held = hashes[ends[text - 1] if text else 0 : ends[text]]
                wanted = self.shingles[item]
                share = np.isin(wanted, held).mean()
                if share >= self.threshold:
                    out.append((offset + int(text), item, float(share)))
        return out


def item_blocks(items: DataFrame, threshold: float = SIMILAR) -> Iterator[tuple[list[int], ItemBlock]]:
    """The items in blocks of about ``BLOCK_CHARS`` characters, each with its ids."""
    items = items.select("item_id", "text").where(F.length("text") > 0)
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-chars // BLOCK_CHARS)
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        yield part.column("item_id").to_pylist(), ItemBlock(part.column("text").to_pylist(), threshold)


def contained_items(documents: DataFrame, items: DataFrame, threshold: float = SIMILAR) -> DataFrame:
    """``(doc_id, item_id, containment)``, one row for each document and each item that it contains.

    ``containment`` is the share of the item's distinct shingles of
    ``SHINGLE_WORDS`` words that the document holds, at least ``threshold``.
    """
    schema = "doc_id bigint, item_id bigint, containment double"
    docs = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    result = documents.sparkSession.createDataFrame([], schema)
    for ids, block in item_blocks(items, threshold):

        def search(batches: Iterator[pa.RecordBatch], ids=ids, block=block) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = block.matches(batch.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").take(pa.array([t for t, _, _ in rows], pa.int64())),
                        pa.array([ids[i] for _, i, _ in rows], pa.int64()),
                        pa.array([share for _, _, share in rows], pa.float64()),
                    ],
                    names=["doc_id", "item_id", "containment"],
                )

        result = result.unionByName(docs.mapInArrow(search, schema))
    return result


def without_items(documents: DataFrame, items: DataFrame, threshold: float = SIMILAR) -> DataFrame:
    """The documents that contain none of the items, columns unchanged."""
    for _, block in item_blocks(items, threshold):

        def clean(texts: list[str | None], block=block) -> np.ndarray:
            keep = np.ones(len(texts), dtype=bool)
            keep[[t for t, _, _ in block.matches(texts)]] = False
            return keep

        documents = keep_rows(documents, "text", clean)
    return documents
