"""Shared storage: the checkpoint folder comes from the session, new folders are unique."""

from __future__ import annotations

import os

from vicinity.sources import storage


def test_shared_dir_and_new_folders(spark, scratch):
    base = storage.shared_dir(spark)
    assert base
    first, second = storage.new_dir(spark, "t"), storage.new_dir(spark, "t")
    assert first != second and first.startswith(base) and second.startswith(base)
    assert storage.stable_dir(spark, "t1") == storage.stable_dir(spark, "t1")
    assert not storage.path_exists(spark, first)
    spark.range(3).write.parquet(os.path.join(scratch, "done"))
    assert storage.is_complete(spark, os.path.join(scratch, "done"))
    assert not storage.is_complete(spark, os.path.join(scratch, "missing"))


def test_checkpointed_cuts_lineage(spark):
    df = spark.range(10).selectExpr("id * 2 AS v")
    kept = storage.checkpointed(df)
    assert sorted(r[0] for r in kept.collect()) == list(range(0, 20, 2))
    assert "Range" not in kept._jdf.queryExecution().optimizedPlan().toString()
