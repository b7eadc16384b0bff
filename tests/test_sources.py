"""Landed-line parsing, typed CSV reading and writing, and the synthetic tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.errors import AnalysisException

from vicinity.sources import csv_io, landed, synthetic

T0 = dt.datetime(2026, 3, 1, 8, 0, 0)
T1 = dt.datetime(2026, 3, 3, 8, 0, 0)
LINES_DDL = "source_file STRING, line_no BIGINT, line STRING, landed_at TIMESTAMP"


def _lines(spark, rows):
    return spark.createDataFrame(rows, LINES_DDL)


def test_point_lines_parse_and_quarantine(spark):
    # Made-up landed point files, one of them delivered twice and one with Windows line ends.
    rows = [
        ("people/p-1.csv", 1, "1,10,20", T0),
        ("people/p-1.csv", 2, "2,,5", T0),  # empty x is NULL
        ("people/p-1.csv", 3, "3,a,5", T0),  # letter in a number
        ("people/p-1.csv", 4, "4,5", T0),  # too few fields
        ("people/p-1.csv", 5, "", T0),  # empty line: skipped
        ("people/p-1.csv", 6, "p7,1,1", T0),  # prefixed id
        ("people/p-1.csv", 7, "8,3.5,1", T0),  # decimal
        ("infected/i-1.csv", 1, "1,10,20\r", T0),
        ("infected/i-1.csv", 1, "1,10,20\r", T1),  # second delivery of the same file
        ("people-some-infected/s-1.csv", 1, "5,1,2,yes", T0),
        ("people-some-infected/s-1.csv", 2, "6,1,2, yes", T0),
        ("people-some-infected/s-1.csv", 3, "7,1,2,", T0),
        ("people-some-infected/s-1.csv", 4, "9,1,2", T0),  # status missing
        ("people-some-infected/s-1.csv", 5, "-10,-1,-2,no,extra", T0),  # too many fields
    ]
    df = _lines(spark, rows)
    good = sorted((tuple(r) for r in landed.read_point_lines(df).collect()), key=str)
    assert good == sorted(
        [
            ("people", 1, 10, 20, None),
            ("people", 2, None, 5, None),
            ("infected", 1, 10, 20, None),
            ("people-some-infected", 5, 1, 2, "yes"),
            ("people-some-infected", 6, 1, 2, " yes"),
            ("people-some-infected", 7, 1, 2, None),
        ],
        key=str,
    )
    rejects = sorted((r["source_file"], r["line_no"]) for r in landed.point_line_rejects(df).collect())
    assert rejects == [
        ("people-some-infected/s-1.csv", 4),
        ("people-some-infected/s-1.csv", 5),
        ("people/p-1.csv", 3),
        ("people/p-1.csv", 4),
        ("people/p-1.csv", 6),
        ("people/p-1.csv", 7),
    ]


def test_purchase_lines_header_and_bad_values(spark):
    rows = [
        ("purchases/a.csv", 1, "TransID,CustID,TransTotal,TransNumItems,TransDesc", T0),
        ("purchases/a.csv", 2, "3,1,oops,2,c", T0),
        ("purchases/a.csv", 3, "4,1,600.00006,2", T0),  # four fields: padded with NULL
        ("purchases/a.csv", 4, "5,,$45.00,x,d,e", T0),  # six fields: the sixth is ignored
        ("purchases/a.csv", 5, "6,2,-1.5,3,f\r", T0),
    ]
    df = _lines(spark, rows)
    got = {r["TransID"]: tuple(r) for r in landed.read_purchase_lines(df).collect()}
    assert got[3] == (3, 1, None, 2, "c")
    assert got[4][:4] == (4, 1, pytest.approx(600.00006), 2) and got[4][4] is None
    assert got[5] == (5, None, None, None, "d")
    assert got[6] == (6, 2, -1.5, 3, "f")
    headerless = [tuple(r) for r in landed.read_purchase_lines(df, header=False).collect()]
    assert (None, None, None, None, "TransDesc") in headerless
    rejects = sorted(r["line_no"] for r in landed.purchase_line_rejects(df).collect())
    assert rejects == [2, 3, 4]
    report = landed.purchase_file_report(df).collect()[0]
    assert (report["data_lines"], report["rejected_lines"]) == (4, 3)


def test_csv_round_trip_and_existing_folder(spark, scratch):
    df = spark.createDataFrame(
        [(1, 2, 600.00006, 3, "a,b"), (2, None, None, None, None)],
        "TransID BIGINT, CustID BIGINT, TransTotal FLOAT, TransNumItems INT, TransDesc STRING",
    )
    out = os.path.join(scratch, "t1")
    csv_io.write_csv(df, out)
    back = csv_io.read_purchases_csv(spark, out)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    with pytest.raises(AnalysisException):
        csv_io.write_csv(df, out)
    headerless = csv_io.read_purchases_csv(spark, out, header=False).collect()
    assert any(r["TransDesc"] == "TransDesc" and r["TransID"] is None for r in headerless)


def test_points_csv_failfast(spark, scratch):
    path = os.path.join(scratch, "points.csv")
    with open(path, "w") as f:
        f.write("1,,3\n2,5,6\n")
    assert sorted(map(tuple, csv_io.read_points_csv(spark, path).collect())) == [(1, None, 3), (2, 5, 6)]
    bad = os.path.join(scratch, "bad.csv")
    with open(bad, "w") as f:
        f.write("1,a,3\n")
    with pytest.raises(Exception):
        csv_io.read_points_csv(spark, bad).collect()


def test_synthetic_tables_are_stable_and_in_domain(spark):
    people = synthetic.generate_people(spark, 2000, max_xy=50, seed=3)
    again = synthetic.generate_people(spark, 2000, max_xy=50, seed=3).repartition(7)
    assert sorted(map(tuple, people.collect())) == sorted(map(tuple, again.collect()))
    stats = people.agg({"x": "min", "y": "max", "id": "count"}).collect()[0]
    assert stats["min(x)"] >= 0 and stats["max(y)"] <= 50 and stats["count(id)"] == 2000
    infected = synthetic.sample_infected(people, 2000, 100, seed=3)
    assert 1 <= infected.count() <= 100
    customers = synthetic.generate_customers(spark, 300, seed=3)
    c = customers.selectExpr("min(Age)", "max(Age)", "min(length(Name))", "max(length(Name))").collect()[0]
    assert 18 <= c[0] and c[1] <= 100 and 10 <= c[2] and c[3] <= 20
    bought = synthetic.generate_purchases(spark, 3000, 300, seed=3)
    p = bought.selectExpr("min(CustID)", "max(CustID)", "min(TransTotal)", "max(TransTotal)", "max(TransNumItems)").collect()[0]
    assert p[0] >= 1 and p[1] <= 300 and p[2] >= 10 and p[3] < 2000 and p[4] <= 15
