"""End-to-end jobs: stored hand-off tables, reuse after a stop, refusal to overwrite."""

from __future__ import annotations

import os
import struct

import pytest

from tests.conftest import duckdb_over
from vicinity.plans import jobs
from vicinity.plans.batch_sql import READ_PURCHASE_FILES_SQL
from vicinity.sources import storage


def test_stored_t1_is_reused(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    first = jobs.stored_t1(spark, data_dir)
    marker = os.path.join(first.removeprefix("file:"), "_SUCCESS")
    stamp = os.path.getmtime(marker)
    assert jobs.stored_t1(spark, data_dir) == first
    assert os.path.getmtime(marker) == stamp
    assert storage.is_complete(spark, first)


def test_purchase_stats_job_within_rank_tolerance(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    got = {r["TransNumItems"]: r for r in jobs.purchase_stats_job(spark, data_dir).collect()}
    con = duckdb_over(data_dir)
    t1 = con.execute(
        f"SELECT TransNumItems, TransTotal FROM ({READ_PURCHASE_FILES_SQL}) p WHERE TransTotal > CAST(600 AS FLOAT)"
    ).fetchall()
    groups = {}
    for k, v in t1:
        groups.setdefault(k, []).append(v)
    assert set(got) == set(groups)
    for k, values in groups.items():
        ordered = sorted(values)
        n = len(ordered)
        row = got[k]
        assert row["MinTotal"] == ordered[0] and row["MaxTotal"] == ordered[-1]
        ranks = [i + 1 for i, v in enumerate(ordered) if v == row["MedianTotal"]]
        assert any(abs(r - -(-n // 2)) <= -(-n // 10000) for r in ranks)


def test_purchase_tables_store_and_refuse_existing_folder(spark, scratch):
    m = struct.unpack("f", struct.pack("f", 600.00006))[0]
    # Made-up purchases and customers.
    bought = spark.createDataFrame(
        [(1, 1, 700.0, 2, "a"), (2, 1, 800.0, 2, "b"), (3, 2, m, 1, "c"), (4, 3, 500.0, 1, "d")],
        "TransID BIGINT, CustID BIGINT, TransTotal FLOAT, TransNumItems INT, TransDesc STRING",
    )
    customers = spark.createDataFrame(
        [(1, "x", 20, 1, 10.0), (2, "y", 30, 2, 20.0)],
        "ID BIGINT, Name STRING, Age INT, CountryCode INT, Salary FLOAT",
    )
    out = os.path.join(scratch, "run")
    stored = jobs.purchase_tables(bought, customers, out, exact=True)
    assert sorted(r["TransID"] for r in stored["T1"].collect()) == [1, 2, 3]
    assert {tuple(r) for r in stored["T2"].collect()} == {(2, 750.0, 700.0, 800.0), (1, m, m, m)}
    assert [tuple(r) for r in stored["T3"].collect()] == [(1, 20, 4, 1500.0)]
    lazy = jobs.purchase_tables(bought, customers)
    assert sorted(map(tuple, lazy["T3"].collect())) == [(1, 20, 4, 1500.0)]
    with pytest.raises(Exception):
        jobs.purchase_tables(bought, customers, out)
