"""Vector search against all pairs, and archives against the pages written."""

from __future__ import annotations

import gzip
import hashlib
import io
import pickle
import re

import numpy as np
from pyspark.sql import functions as F

from vicinity.llm import mtree, warc


def test_top_k_matches_all_pairs(spark):
    rng = np.random.default_rng(3)
    vectors = [rng.normal(size=6).tolist() for _ in range(700)]
    vectors += [vectors[0]] * 30 + [[0.0] * 6] * 3
    odd = [None, [], [None] * 6, [float("nan")] * 6, [float("inf")] * 6, [1.0, 2.0]]
    table = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id bigint, embedding array<double>")
    whole = np.floor(256 * np.array(vectors)).astype(np.int64)
    expected = []
    for query in range(0, len(vectors), 50):
        scores = whole @ whole[query]
        best = [i for i in np.lexsort((np.arange(len(scores)), -scores)) if i != query][:5]
        expected += [(query, rank + 1, int(i), int(scores[i])) for rank, i in enumerate(best)]
    found = mtree.top_k(table, F.col("vec_id") % 50 == 0).collect()
    assert sorted(map(tuple, found)) == expected
    huge = spark.createDataFrame([(9000, [1e20] * 6)], table.schema)
    repeated = table.union(table.where("vec_id < 100")).union(huge)
    assert sorted(map(tuple, mtree.top_k(repeated, F.col("vec_id") % 50 == 0).collect())) == expected
    assert mtree.top_k(table.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_limit_of_components_is_found_once_per_vector(spark):
    largest = float(np.sqrt(2.0**52 / 2) / 256 - 1)
    above = float(np.nextafter(largest, np.inf))
    kept = [[largest, -largest], [0.5, -0.5], [largest]]
    dropped = [[above, 0.0], [0.0, -above], [1.0, None], [float("nan"), 1.0], [1.0, -float("inf")], [None, None], [], None]
    rows = [*enumerate(kept + dropped), (None, [1.0, 2.0])]
    ready = mtree.scaled(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), 256)
    assert {r.vec_id: r.v for r in ready.collect()} == {i: [float(np.floor(256 * x)) for x in v] for i, v in enumerate(kept)}
    # What stands in a lambda function runs for every component.
    plan = ready._jdf.queryExecution().optimizedPlan().toString()
    lambdas = plan.split("lambdafunction(")[1:]
    assert lambdas and not any("sqrt" in part.split(", lambda ", 1)[0].lower() for part in lambdas), plan


def test_copies_are_found_without_sorting_by_whole_vectors(spark):
    rows = [(i, [float(i % 3), 1.0]) for i in range(30)] + [(30, [1.0]), (31, [5.0, 1.0])]
    trees = mtree.index(spark.createDataFrame(rows, "vec_id bigint, v array<double>"), 2)
    indexed = []
    for row in trees.collect():
        pages = [pickle.loads(row.tree)[1]]
        while pages:
            page = pages.pop()
            pages += page.children or []
            indexed += [] if page.ids is None else page.ids.tolist()
    assert sorted(indexed) == [*range(9), 30, 31]  # the three smallest ids of each vector
    plan = trees._jdf.queryExecution().executedPlan().toString()
    first_keys = re.findall(r"Sort \[([^ ,]+)", plan)
    assert first_keys and not any("v#" in key for key in first_keys), plan


def tree_of(vectors):
    """An M-tree over whole-number vectors whose ids are their places, with its routing vector and common length."""
    norms = (vectors**2).sum(axis=1)
    lifted = np.column_stack((vectors, np.sqrt(norms.max() - norms)))
    return mtree.build(lifted, np.arange(len(vectors)), lifted[0]), lifted[0], float(np.sqrt(norms.max()))


def test_queries_that_go_through_a_tree_together_get_their_own_best():
    rng = np.random.default_rng(5)
    vectors = rng.integers(-4, 5, size=(3000, 4)).astype(float)  # many equal scores
    vectors[::5] = 0.0
    tree, router, length = tree_of(vectors)
    own = np.arange(0, 3000, 7)
    scores, ids = mtree.search(tree, router, vectors[own], own, 5, length)
    for query, found_scores, found_ids in zip(own, scores, ids, strict=True):
        products = vectors @ vectors[query]
        best = [i for i in np.lexsort((np.arange(3000), -products)) if i != query][:5]
        assert (found_ids.tolist(), found_scores.tolist()) == (best, products[best].tolist())


def test_far_pages_are_never_compared():
    class Counted(np.ndarray):
        """Vectors that count how often they are taken for a comparison."""

        taken = 0

        def __getitem__(self, key):
            Counted.taken += 1
            return np.asarray(super().__getitem__(key))

    rng = np.random.default_rng(6)
    centres = rng.normal(size=(40, 16))
    centres *= 4000 / np.linalg.norm(centres, axis=1)[:, None]
    vectors = np.floor(np.repeat(centres, 100, axis=0) + rng.normal(size=(4000, 16)))
    tree, router, length = tree_of(vectors)
    leaves, pages = [], [tree]
    while pages:
        page = pages.pop()
        pages += page.children or []
        if page.children is None:
            page.vectors = page.vectors.view(Counted)
            leaves.append(page)
    own = np.arange(100)  # all of one cluster
    mtree.search(tree, router, vectors[own], own, 5, length)
    assert 0 < Counted.taken < len(leaves) / 4


def test_archives_hold_every_page(spark, scratch):
    large, other = "é" * 600, "y" * 1000
    pages = [(1, "http://a", large), (2, None, large), (3, "http://c\r\nx: y", other), (4, "d", "small"), (5, "e", "small"), (6, "f", None), (7, "g", large)]
    table = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    found = {r.page_id: r for r in warc.archive_pages(table, f"file://{scratch}/archives").collect()}
    for page, _, html in pages:
        payload = (html or "").encode()
        assert (found[page].payload_bytes, found[page].payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
    assert {p: (r.record_type, r.refers_to) for p, r in found.items() if p < 3} == {1: ("revisit", 7), 2: ("revisit", 7)}
    assert all(found[p].record_type == "response" and found[p].refers_to is None for p in range(3, 8))
    assert warc.archive_pages(table.limit(0)).count() == 0


def test_normaliser_gives_each_record_a_member_of_its_own():
    records = [warc.record(i, None, b"x" * size, "00" * 20, None, "2026-01-01T00:00:00Z") for i, size in enumerate((0, 5, 3_000_000))]
    target, index = io.BytesIO(), io.BytesIO()
    assert warc.normalise(io.BytesIO(gzip.compress(b"".join(records))), target, index) == 3
    for line, expected in zip(index.getvalue().decode().splitlines(), records, strict=True):
        offset, size, _ = line.split(" ")
        assert gzip.decompress(target.getvalue()[int(offset) : int(offset) + int(size)]) == expected
