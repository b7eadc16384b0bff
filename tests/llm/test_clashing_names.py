"""Columns of the input that are named like those the operators use inside."""

from __future__ import annotations

from vicinity.llm import fuzzy_lines, ngram_join, severity

TEXT = "one two three four five six seven\nA line that both documents have in common"


def test_extra_columns_stay(spark):
    rows = [(1, TEXT, "a", "b", "c", "d", "e"), (2, TEXT, "a", "b", "c", "d", "e"), (3, None, None, None, None, None, None)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, _doc string, line_nos string, Lines_Removed string, _surplus string, _text string")
    cut = fuzzy_lines.without_repeated_lines(table)
    assert cut.columns == ["doc_id", "text", "_doc", "line_nos", "_surplus", "_text", "lines_removed"]
    assert {r.doc_id: (r.text, r._doc, r.lines_removed) for r in cut.collect()} == {1: (TEXT, "a", 0), 2: ("", "a", 2), 3: (None, None, 0)}
    assert sorted(r.doc_id for r in ngram_join.one_per_class(table).collect()) == [1, 3]
    model = severity.fit(table, spark.createDataFrame([(1, 0)], "doc_id bigint, flag int"))
    assert severity.score(table, model).where("_text = 'e'").count() == severity.without_toxic(table, model).where("_text = 'e'").count() == 2
