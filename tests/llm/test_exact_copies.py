"""Exact copies against grouping whole texts in Python."""

from __future__ import annotations

from collections import defaultdict

from vicinity.llm.exact_copies import exact_copies


def test_matches_grouping_whole_texts(spark):
    long = "long text " * 5000
    texts = [None, "", "a", "b", "b", " b", "B", "é", "é", "same", "same", "same", long + "x", long + "y", long + "x", "only one of this length"]
    texts += ["crowd"] * 200
    table = spark.createDataFrame([(i, t, i % 3, "old") for i, t in enumerate(texts)], "doc_id bigint, text string, n_bytes int, Kept string")
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[text or ""].append(i)
    expected = {i: (i % 3, max(g), len(g), i == max(g)) for g in groups.values() for i in g}
    found = exact_copies(table)
    assert found.columns == ["doc_id", "n_bytes", "keep_id", "group_size", "kept"]
    assert {r.doc_id: tuple(r)[1:] for r in found.collect()} == expected


def test_one_row_of_a_group_stays(spark):
    rows = [(1, "x"), (1, "x"), (None, "x"), (None, "y"), (None, "y"), (2, "z")]
    found = exact_copies(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.keep_id or 0, r.group_size) for r in found if r.kept) == [(0, 2), (1, 3), (2, 1)]
    assert len(found) == len(rows)


def test_empty_table(spark):
    assert exact_copies(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
