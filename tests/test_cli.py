"""The command-line runner stores a query's rows in a new folder."""

from __future__ import annotations

import os

import pytest

from vicinity import cli


def test_run_writes_result(spark, data_root, scratch, capsys):
    assert cli.main(["list"]) == 0
    assert "contact_pairs" in capsys.readouterr().out
    out = os.path.join(scratch, "pairs")
    data_dir = os.path.join(data_root, "sf0.001")
    assert cli.main(["run", "contact_pairs", "--data", data_dir, "--out", out]) == 0
    stored = spark.read.parquet(out)
    assert stored.columns == ["person_id", "infected_id"]
    assert stored.count() == cli.QUERIES["contact_pairs"](spark, data_dir).count()
    with pytest.raises(Exception):
        cli.main(["run", "contact_pairs", "--data", data_dir, "--out", out])


def test_stream_once(spark, scratch):
    import datetime as dt

    from vicinity.streaming import jobs as stream_jobs
    from vicinity.streaming.landing import BatchStore, job_folders

    landing = os.path.join(scratch, "landing")
    # Made-up purchase file with a header, one line above 600 and one below.
    rows = [
        ("purchases/a.csv", 1, "TransID,CustID,TransTotal,TransNumItems,TransDesc", dt.datetime(2026, 3, 1)),
        ("purchases/a.csv", 2, "1,7,650.5,2,x", dt.datetime(2026, 3, 1)),
        ("purchases/a.csv", 3, "2,7,10.0,1,y", dt.datetime(2026, 3, 1)),
    ]
    spark.createDataFrame(rows, "source_file STRING, line_no BIGINT, line STRING, landed_at TIMESTAMP").write.parquet(
        os.path.join(landing, "delivery=1")
    )
    root = os.path.join(scratch, "state")
    argv = ["stream", "high_value_purchases", "--feed", f"purchases={landing}", "--root", root, "--once"]
    assert cli.main(argv) == 0
    store = BatchStore(spark, job_folders(root)[1])
    assert [r["TransID"] for r in stream_jobs.high_value_purchases_result(store).collect()] == [1]
