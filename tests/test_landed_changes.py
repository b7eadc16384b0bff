"""What changes when files arrive in parts, late or with unusual text. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

from vicinity.operators import contacts
from vicinity.plans import jobs
from vicinity.sources import csv_io, landed
from vicinity.sources.tables import LINES_DDL, PURCHASES_DDL
from vicinity.streaming.landing import BatchStore, accept_first_deliveries

HEADER = "TransID,CustID,TransTotal,TransNumItems,TransDesc"


def _lines(spark, name, rows, day, first=1):
    stamp = dt.datetime(2026, 3, day)
    return spark.createDataFrame([(name, first + i, line, stamp) for i, line in enumerate(rows)], LINES_DDL)


def test_a_delivery_may_go_on_in_later_batches(spark, scratch):
    store = BatchStore(spark, os.path.join(scratch, "store"))
    parts = [_lines(spark, "a.csv", [f"{i}"], 1, first=i) for i in range(3)]
    again = _lines(spark, "a.csv", ["0", "1", "2"], 2)
    kept = [accept_first_deliveries(store, batch, i).count() for i, batch in enumerate([*parts, again, parts[1]])]
    assert kept == [1, 1, 1, 0, 1]


def test_stored_t1_follows_the_landed_files(spark, scratch):
    table = os.path.join(scratch, "purchase_lines.parquet")
    _lines(spark, "a.csv", [HEADER, "1,1,700,2,x"], 1).write.parquet(table)
    first = jobs.stored_t1(spark, scratch)
    assert jobs.stored_t1(spark, scratch) == first
    _lines(spark, "b.csv", [HEADER, "2,1,900,2,y"], 2).write.mode("append").parquet(table)
    assert [r["MedianTotal"] for r in jobs.purchase_stats_exact_job(spark, scratch).collect()] == [800.0]
    written = jobs.high_value_purchases_job(spark, scratch)
    assert os.path.dirname(written.inputFiles()[0].removeprefix("file://")) == jobs.stored_t1(spark, scratch).removeprefix("file:")
    # A write that was cut off leaves a folder without its success marker.
    os.makedirs(os.path.join(os.path.dirname(jobs.stored_t1(spark, scratch).removeprefix("file:")), "attempt-9"))
    assert jobs.read_t1(spark, jobs.stored_t1(spark, scratch)).count() == 2


def test_csv_keeps_spaces(spark, scratch):
    rows = [(1, 1, 700.0, 1, " lead"), (2, 1, 700.0, 1, "trail  "), (3, 1, 700.0, 1, "   ")]
    csv_io.write_csv(spark.createDataFrame(rows, PURCHASES_DDL), os.path.join(scratch, "out"))
    found = csv_io.read_csv(spark, os.path.join(scratch, "out"), PURCHASES_DDL)
    assert sorted(r["TransDesc"] for r in found.collect()) == sorted(r[4] for r in rows)


def test_an_id_that_moved_is_no_contact_of_itself(spark):
    people = spark.createDataFrame([(7, 0, 0, "yes"), (7, 1, 0, "no")], "id BIGINT, x INT, y INT, infected STRING")
    assert [r["num_contacts"] for r in contacts.contact_counts(people, ids_are_copies=False).collect()] == [0]


def test_few_files_leave_the_text_where_it_is(spark):
    plan = landed.first_deliveries(_lines(spark, "a.csv", ["1"], 1))._jdf.queryExecution().optimizedPlan().toString()
    assert "strategy=broadcast" in plan
