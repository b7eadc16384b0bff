"""Jobs that keep stored tables up to date as files land. All landed lines here are made up."""

from __future__ import annotations

import datetime as dt
import os
import random
from itertools import permutations

import pytest

from tests.conftest import assert_same_rows, duckdb_over
from vicinity.operators.contact_days import new_contacts_by_day
from vicinity.plans import batch_sql as sql
from vicinity.plans import jobs, purchase_merge
from vicinity.sources import landed, versions

LINES = "source_file string, line_no bigint, line string, landed_at timestamp"
START = dt.datetime(2026, 3, 1)


def _file(name: str, day: int, *lines: str) -> list[tuple]:
    return [(name, nr + 1, line, START + dt.timedelta(days=day)) for nr, line in enumerate(("header", *lines))]


FILES = {
    "a": _file("a", 1, "1,7,700.0,2,old", "2,7,650.0,1,a", ",7,1.0,1,nameless", "3,7,10.0,1,x", "3,7,20.0,1,y"),
    "b": _file("b", 3, "1,8,,,", "4,8,900.0,3,b"),
    "c": _file("c", 2, "1,9,100.0,1,middle", "4,9,1.0,1,earlier"),
    "d": _file("d", 3, "4,9,601.0,1,same time"),
}
CURRENT = {1: (8, None, None, None, "b"), 2: (7, 650.0, 1, "a", "a"), 3: (7, 20.0, 1, "y", "a"), 4: (9, 601.0, 1, "same time", "d")}


@pytest.mark.parametrize("name", ["current_purchases_job", "purchase_reports_job", "new_contacts_by_day_job"])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_jobs_match_duckdb(spark, data_root, scale, name):
    data_dir = os.path.join(data_root, scale)
    expected = duckdb_over(data_dir).execute(getattr(sql, f"{name.upper()}_SQL"))
    assert_same_rows(getattr(jobs, name)(spark, data_dir), expected.fetchall(), [d[0] for d in expected.description])


@pytest.mark.parametrize("order", list(permutations("abcd"))[::5])
def test_files_merge_in_any_order(spark, scratch, order):
    landed_lines: list[tuple] = []
    for name in order:
        landed_lines += FILES[name]
        purchase_merge.merge_files(spark.createDataFrame(landed_lines, LINES), scratch)
    found = {r.TransID: tuple(r)[1:] for r in purchase_merge.current_purchases(spark, scratch).collect()}
    assert found == CURRENT
    assert [(r.source_file, r.line_no) for r in purchase_merge.set_aside(spark, scratch).collect()] == [("a", 4)]


def test_a_merge_rewrites_only_touched_buckets(spark, scratch):
    many = _file("m", 0, *[f"{i},1,5.0,1,z" for i in range(100, 400)])
    assert len(purchase_merge.merge_files(spark.createDataFrame(many, LINES), scratch, buckets=8)) == 8
    assert len(purchase_merge.merge_files(spark.createDataFrame(many + FILES["d"], LINES), scratch)) == 1
    again = [(f, n, line, at + dt.timedelta(days=9)) for f, n, line, at in FILES["d"]]
    pointer = versions.get_current(spark, scratch)
    assert purchase_merge.merge_files(spark.createDataFrame(many + FILES["d"] + again, LINES), scratch) == []
    assert versions.get_current(spark, scratch) == pointer
    assert purchase_merge.current_purchases(spark, scratch).count() == 301
    # The landed files are others now, so the table starts anew.
    purchase_merge.merge_files(spark.createDataFrame(FILES["a"], LINES), scratch)
    assert purchase_merge.current_purchases(spark, scratch).count() == 3


def test_merge_without_files(spark, scratch):
    purchase_merge.merge_files(spark.createDataFrame([], LINES), scratch)
    assert purchase_merge.current_purchases(spark, scratch).count() == purchase_merge.set_aside(spark, scratch).count() == 0


def test_reports_go_on_after_a_stop_and_renew_together(spark, scratch, monkeypatch):
    customers = spark.createDataFrame(_file("k", 0, "7,Ann,20,1,5.0", "9,Bob,21,1,5.0"), LINES)
    lines = spark.createDataFrame(FILES["a"], LINES)

    def stop(*args, **kwargs):
        raise RuntimeError("stopped after T1")

    with monkeypatch.context() as patch:
        patch.setattr(jobs.purchases, "purchase_stats", stop)
        with pytest.raises(RuntimeError):
            jobs.purchase_reports(lines, customers, scratch)
    with monkeypatch.context() as patch:
        patch.setattr(jobs.purchases, "high_value_purchases", stop)  # T1 is there already
        totals = jobs.purchase_reports(lines, customers, scratch).collect()
    assert sorted(map(tuple, totals)) == [("T1", 2, 650.0, 700.0), ("T2", 2, 650.0, 700.0), ("T3", 1, 1350.0, 1350.0)]
    totals = jobs.purchase_reports(lines.unionByName(spark.createDataFrame(FILES["d"], LINES)), customers, scratch).collect()
    assert sorted(map(tuple, totals)) == [("T1", 3, 601.0, 700.0), ("T2", 2, 601.0, 700.0), ("T3", 2, 601.0, 1350.0)]
    reports = jobs.stored_reports(spark, scratch)
    assert {name: table.count() for name, table in reports.items()} == {"T1": 3, "T2": 2, "T3": 2}


def test_reports_of_no_purchases(spark, scratch):
    nothing = spark.createDataFrame([], LINES)
    assert sorted(map(tuple, jobs.purchase_reports(nothing, nothing, scratch).collect())) == [(t, 0, None, None) for t in ("T1", "T2", "T3")]


def test_contact_days_match_listing_all_pairs(spark):
    rng = random.Random(3)

    def rows(ids: range, crowd: int) -> list[tuple]:
        out = [(i, rng.randrange(60), rng.randrange(60), START.date() + dt.timedelta(days=rng.randrange(5))) for i in ids]
        out += [(i, x, y, day + dt.timedelta(days=1)) for i, x, y, day in out[::4]]  # delivered again
        out += [(i, rng.randrange(60), y, day) for i, _, y, day in out[::9]]  # a second position
        return out + [(i + 1000, 30, 30, START.date()) for i in range(crowd)] + [(5000, None, 3, START.date())]

    people, infected = rows(range(200), 50), rows(range(150, 230), 20)
    known: dict[tuple, dt.date] = {}
    for own, x, y, day in people:
        for other, ix, iy, other_day in infected:
            if own != other and None not in (x, ix) and (x - ix) ** 2 + (y - iy) ** 2 <= 36:
                known[own, other] = min(known.get((own, other), dt.date.max), max(day, other_day))
    first = {own: min(d for (o, _), d in known.items() if o == own) for own, _ in known}
    expected = {day: (list(known.values()).count(day), list(first.values()).count(day)) for day in known.values()}
    ddl = "id bigint, x int, y int, day date"
    found = new_contacts_by_day(spark.createDataFrame(people, ddl), spark.createDataFrame(infected, ddl)).collect()
    assert {r.day: (r.new_contacts, r.new_people) for r in found} == expected


def test_files_of_empty_lines_have_a_report_row(spark):
    lines = [("people/e.csv", 1, "", START), ("people/e.csv", 2, "\r", START)]
    table = spark.createDataFrame(lines, LINES)
    for report in (landed.purchase_file_report, landed.customer_file_report, landed.point_file_report):
        row = report(table).first()
        assert (row.source_file, row.data_lines, row.rejected_lines, row.first_landed_at) == ("people/e.csv", 0, 0, START)
