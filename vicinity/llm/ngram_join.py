"""Near-duplicate texts by an n-gram Jaccard join with MinHash bands.

1. Every text gets a MinHash signature of its word shingles, cut into bands;
   the number of bands and rows follows from the recall asked for. Equal texts
   form one class, and only its member with the smallest id goes on.
2. Texts are shuffled on band hashes. Each bucket links its members to its
   smallest id, never all pairs, and union-find gives groups of candidates.
3. Within a group, all pairs are compared on their full shingle sets. A large
   group is dealt out as pairs of blocks of bounded size, each one task's work.
4. Verified links are counted per text and joined into near-duplicate classes.

``doc_id`` names a document: rows that repeat an id count as one document. Rows
without an id take no part, and texts without words have no links.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vicinity.llm.words import SIMILAR, shingle_hashes
from vicinity.operators.graph import connected_components
from vicinity.operators.joins import splittable_join
from vicinity.sources.storage import checkpointed

RECALL = 0.999
MAX_HASHES = 64
BLOCK_MEMBERS = 400
CHUNK_TEXTS = 512
OUTPUT_ROWS = 4096
_COLUMNS = 4096

#: From texts to the hashes of all their shingles in order, and where each text's shingles end.
Shingler = Callable[[list[str | None]], tuple[np.ndarray, np.ndarray]]


def choose_bands(similarity: float = SIMILAR, recall: float = RECALL, max_hashes: int = MAX_HASHES) -> tuple[int, int]:
    """(bands, rows): the most rows per band, thus the fewest false candidates,
    with which a pair of ``similarity`` shares a band with chance ``recall``."""
    for rows in range(max_hashes, 0, -1):
        bands = max_hashes // rows
        if 1 - (1 - similarity**rows) ** bands >= recall:
            return bands, rows
    raise ValueError("no banding reaches this recall with so few hashes")


def band_keys(texts: list[str | None], bands: int, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Band hashes per text (0 where it has no words) and the number of its shingles."""
    odd = np.random.Generator(np.random.PCG64(7)).integers(0, 1 << 63, bands * rows, dtype=np.uint64)
    odd = odd * np.uint64(2) + np.uint64(1)
    out = np.zeros((len(texts), bands), dtype=np.uint64)
    sizes = np.zeros(len(texts), dtype=np.int64)
    for first in range(0, len(texts), CHUNK_TEXTS):
        hashes, ends = shingle_hashes(texts[first : first + CHUNK_TEXTS])
        count = np.diff(ends, prepend=0)
        sizes[first : first + CHUNK_TEXTS] = count
        full = np.flatnonzero(count)
        starts = (ends - count)[full]
        if not len(full):
            continue
        for k, multiplier in enumerate(odd):
            minima = np.minimum.reduceat(hashes * multiplier, starts)
            column = out[first + full, k // rows]
            out[first + full, k // rows] = (column ^ minima) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(k + 1)
    return out, sizes


def signatures(documents: DataFrame, bands: int, rows: int) -> DataFrame:
    """``(doc_id, digest, bands)`` of the texts that have words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            keys, sizes = band_keys(texts, bands, rows)
            digests = [hashlib.blake2b((t or "").encode("utf-8", "surrogatepass"), digest_size=16).digest() for t in texts]
            offsets = pa.array(np.arange(len(texts) + 1, dtype=np.int32) * bands)
            lists = pa.ListArray.from_arrays(offsets, pa.array(keys.ravel().view(np.int64)))
            out = pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(digests, pa.binary()), lists], names=["doc_id", "digest", "bands"])
            yield out.filter(pa.array(sizes > 0))

    docs = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").where("doc_id is not null")
    return docs.mapInArrow(run, "doc_id bigint, digest binary, bands array<bigint>")


def candidate_groups(first_copies: DataFrame) -> DataFrame:
    """``(id, component)`` of texts that are linked by shared band hashes."""
    keys = first_copies.select("doc_id", F.posexplode("bands").alias("band", "key"))
    shared = (
        keys.groupBy("band", "key")
        .agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("_last"))
        .where("hub < _last")
        .drop("_last")
    )
    links = splittable_join(keys, shared, ["band", "key"]).where("doc_id <> hub")
    return connected_components(links.select(F.col("hub").alias("a"), F.col("doc_id").alias("b")))


def _links(left: list[np.ndarray], right: list[np.ndarray], similarity: float) -> np.ndarray:
    """Which pairs of shingle sets have a Jaccard similarity of at least ``similarity``."""
    flat = np.concatenate([*left, *right])
    owner = np.repeat(np.arange(len(left) + len(right)), [len(s) for s in (*left, *right)])
    _, at, count = np.unique(flat, return_inverse=True, return_counts=True)
    shared = count > 1
    column = (np.cumsum(shared) - 1)[at]
    keep = shared[at]
    order = np.argsort(column[keep], kind="stable")
    column, owner = column[keep][order], owner[keep][order]
    common = np.zeros((len(left), len(right)), dtype=np.float32)
    for first in range(0, int(shared.sum()), _COLUMNS):
        a, b = np.searchsorted(column, (first, first + _COLUMNS))
        present = np.zeros((len(left) + len(right), _COLUMNS), dtype=np.float32)
        present[owner[a:b], column[a:b] - first] = 1
        common += present[: len(left)] @ present[len(left) :].T
    total = np.array([len(s) for s in left])[:, None] + np.array([len(s) for s in right])
    # In 32 bits, rounding would lose pairs of exactly this similarity.
    return common.astype(np.float64) * (1 + similarity) >= similarity * total - 1e-6


def _roots(linked: np.ndarray) -> np.ndarray:
    """For each node of a symmetric boolean matrix, the first node of its component."""
    root = np.full(len(linked), -1)
    for start in range(len(linked)):
        if root[start] >= 0:
            continue
        root[start] = start
        frontier = np.array([start])
        while len(frontier):
            near = linked[frontier].any(axis=0) & (root < 0)
            frontier = np.flatnonzero(near)
            root[frontier] = start
    return root


def compare_blocks(
    ids: list[int], texts: list[str], blocks: list[int], similarity: float, shingler: Shingler = shingle_hashes
) -> list[tuple[int, int, int]]:
    """``(id, root, links)`` for the texts of one pair of blocks that have links.

    Texts of a block are compared with those of the other block, or with each
    other if there is one block. ``root`` names a text that the links lead to.
    """
    ids, first = np.unique(np.array(ids), return_index=True)
    blocks = np.array(blocks)[first]
    hashes, ends = shingler([texts[i] for i in first])
    sets = [np.unique(part) for part in np.split(hashes, ends[:-1])]
    linked = np.zeros((len(ids), len(ids)), dtype=bool)
    left = np.flatnonzero(blocks == blocks.min())
    right = np.flatnonzero(blocks == blocks.max())
    found = _links([sets[i] for i in left], [sets[i] for i in right], similarity)
    linked[np.ix_(left, right)] = found
    linked[np.ix_(right, left)] |= found.T
    np.fill_diagonal(linked, False)
    links, root = linked.sum(axis=1), _roots(linked)
    return [(int(ids[i]), int(ids[root[i]]), int(links[i])) for i in np.flatnonzero(links)]


def verified_links(
    documents: DataFrame, groups: DataFrame, similarity: float = SIMILAR, shingler: Shingler = shingle_hashes
) -> DataFrame:
    """``(id, root, links)`` rows that hold every link between texts of a candidate group."""
    sizes = groups.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK_MEMBERS).cast("int").alias("parts"))
    members = splittable_join(groups, sizes, ["component"]).withColumn("own", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    texts = documents.select(F.col("doc_id").cast("bigint").alias("id"), "text")
    dealt = (
        texts.join(members, "id")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("component", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "id", "text")
    )
    keys = ["component", "low", "high"]

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, int]]:
        current, rows = None, []
        for batch in batches:
            for component, low, high, own, doc, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if (component, low, high) != current:
                    if len(rows) > 1:
                        yield from compare_blocks(*map(list, zip(*rows, strict=True)), similarity, shingler)
                    current, rows = (component, low, high), []
                rows.append((doc, text, own))
        if len(rows) > 1:
            yield from compare_blocks(*map(list, zip(*rows, strict=True)), similarity, shingler)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = links(batches)
        while rows := list(islice(found, OUTPUT_ROWS)):
            columns = [pa.array(column, pa.int64()) for column in zip(*rows, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "root", "links"])

    return dealt.select(*keys, "own", "id", "text").repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, "id bigint, root bigint, links bigint")


def near_duplicates(documents: DataFrame, similarity: float = SIMILAR, recall: float = RECALL) -> DataFrame:
    """One row per document: ``doc_id``, ``class_id``, ``text_id``, ``n_links``.

    ``class_id`` is the smallest id among all documents that chains of links
    lead to, ``text_id`` the smallest id of a document with exactly this text,
    and ``n_links`` the number of different texts with a Jaccard similarity of
    at least ``similarity`` to this one. A document without words is a class of its own.
    """
    signed = checkpointed(signatures(documents, *choose_bands(similarity, recall)))
    copies = signed.groupBy("digest").agg(F.min("doc_id").alias("text_id"))
    members = splittable_join(signed.select("doc_id", "digest"), copies, ["digest"]).select("doc_id", "text_id").distinct()
    first_copies = signed.groupBy("digest").agg(F.min(F.struct("doc_id", "bands")).alias("least")).select("least.*")
    links = checkpointed(verified_links(documents, candidate_groups(first_copies), similarity))
    classes = connected_components(links.select(F.col("root").alias("a"), F.col("id").alias("b")))
    counts = links.groupBy("id").agg(F.sum("links").alias("n_links"))
    found = classes.join(counts, "id").select(F.col("id").alias("text_id"), F.col("component").alias("class_id"), "n_links")
    everyone = documents.select(F.col("doc_id").cast("bigint").alias("doc_id")).where("doc_id is not null").distinct()
    return everyone.join(splittable_join(members, found, ["text_id"], "left"), "doc_id", "left").select(
        "doc_id",
        F.coalesce("class_id", "text_id", "doc_id").alias("class_id"),
        F.coalesce("text_id", "doc_id").alias("text_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def one_per_class(documents: DataFrame, similarity: float = SIMILAR) -> DataFrame:
    """``documents`` without those that are near duplicates of one with a smaller id.

    Documents without words or without an id stay.
    """
    surplus = near_duplicates(documents, similarity).where("doc_id <> class_id").select("doc_id")
    return documents.join(surplus, documents["doc_id"] == surplus["doc_id"], "left_anti")
