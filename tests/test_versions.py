"""Replacing earlier output as a whole, and text that survives being stored."""

from __future__ import annotations

import os

import pytest

from vicinity.plans import jobs
from vicinity.sources import versions
from vicinity.sources.csv_io import read_csv, write_csv


def test_a_second_scenario_replaces_both_tables(spark, scratch):
    people = spark.createDataFrame([(i, i % 7, None if i == 3 else i) for i in range(300)], "id bigint, x int, y int")
    draws = []
    for seed in (1, 2, 1):
        jobs.store_scenario(people.repartition(3), scratch, k=40, seed=seed)
        infected, labelled = jobs.read_scenario(spark, scratch)
        drawn = sorted(map(tuple, infected.collect()))
        assert 1 <= len(drawn) <= 40 and len(set(drawn)) == len(drawn)
        assert sorted((r.id, r.x, r.y) for r in labelled.where("infected = 'yes'").collect()) == drawn
        assert labelled.count() == 300 and labelled.where("infected = 'no'").count() == 300 - len(drawn)
        draws.append(drawn)
    assert draws[0] == draws[2] != draws[1]


def test_a_run_that_fails_changes_nothing(spark, scratch):
    with pytest.raises(FileNotFoundError):
        versions.current_folder(spark, scratch)
    first = versions.replace(spark, scratch, lambda folder: spark.range(3).write.parquet(folder))

    def fail(folder: str) -> None:
        spark.range(5).write.parquet(folder)
        raise RuntimeError("stopped half way")

    with pytest.raises(RuntimeError):
        versions.replace(spark, scratch, fail)
    assert versions.current_folder(spark, scratch) == first
    assert spark.read.parquet(versions.current_folder(spark, scratch)).count() == 3


def test_stored_text_comes_back_unchanged(spark, scratch):
    texts = ["plain", "carriage\rreturn", "\r", " spaces ", 'quo"te', "com,ma", "back\\slash", None]
    table = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    write_csv(table, os.path.join(scratch, "a"))
    assert sorted(map(tuple, read_csv(spark, os.path.join(scratch, "a"), "id int, text string").collect())) == list(enumerate(texts))
    texts += ["", "line\nfeed", "both\r\nends\n", "\n"]
    table = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    write_csv(table, os.path.join(scratch, "b"), null="\\N")
    assert sorted(map(tuple, read_csv(spark, os.path.join(scratch, "b"), "id int, text string", null="\\N").collect())) == list(enumerate(texts))
