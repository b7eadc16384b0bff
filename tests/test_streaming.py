"""Landing streams: each file once, later deliveries ignored, restarts exact."""

from __future__ import annotations

import datetime as dt
import os

from vicinity.operators import contacts
from vicinity.sources import landed
from vicinity.streaming import jobs
from vicinity.streaming.landing import BatchStore, accept_first_deliveries, landed_line_stream, run_landing_job

LINES_DDL = "source_file STRING, line_no BIGINT, line STRING, landed_at TIMESTAMP"


def _land(spark, folder, name, rows, when):
    """Write one delivery as a file whose modification time is its landing time."""
    stamp = dt.datetime(2026, 3, 1) + dt.timedelta(days=when)
    df = spark.createDataFrame([(name, i + 1, line, stamp) for i, line in enumerate(rows)], LINES_DDL)
    out = os.path.join(folder, f"delivery={when}")
    df.coalesce(1).write.parquet(out)
    for f in os.listdir(out):
        os.utime(os.path.join(out, f), (stamp.timestamp(), stamp.timestamp()))


def _run(spark, landing, store, handler, checkpoint):
    stream = landed_line_stream(spark, {"points": landing}, files_per_trigger=1)
    run_landing_job(stream, store, handler(store), checkpoint=checkpoint, available_now=True).awaitTermination()


def test_contact_stream_restart_and_redelivery(spark, scratch):
    landing = os.path.join(scratch, "landing")
    store = BatchStore(spark, os.path.join(scratch, "store"))
    checkpoint = os.path.join(scratch, "checkpoint")
    # Made-up point files.
    people_a = ["1,0,0", "2,3,4", "3,50,50", "bad,1,1"]
    infected_a = ["10,1,1", "10,1,1"]
    people_b = ["4,52,50", "5,0,0\r", ""]
    infected_b = ["11,50,51"]
    _land(spark, landing, "people/a.csv", people_a, 0)
    _land(spark, landing, "infected/a.csv", infected_a, 1)
    _run(spark, landing, store, jobs.contact_pairs_handler, checkpoint)
    first = sorted(map(tuple, jobs.contact_pairs_result(store).collect()))
    assert first == [(1, 10), (1, 10), (2, 10), (2, 10)]

    # A restart on the same checkpoint: a second delivery of people/a.csv and new files.
    _land(spark, landing, "people/a.csv", people_a, 2)
    _land(spark, landing, "people/b.csv", people_b, 3)
    _land(spark, landing, "infected/b.csv", infected_b, 4)
    _run(spark, landing, store, jobs.contact_pairs_handler, checkpoint)
    final = sorted(map(tuple, jobs.contact_pairs_result(store).collect()))

    everything = spark.createDataFrame(
        [("people/a.csv", i + 1, l, dt.datetime(2026, 3, 1)) for i, l in enumerate(people_a)]
        + [("infected/a.csv", i + 1, l, dt.datetime(2026, 3, 2)) for i, l in enumerate(infected_a)]
        + [("people/b.csv", i + 1, l, dt.datetime(2026, 3, 4)) for i, l in enumerate(people_b)]
        + [("infected/b.csv", i + 1, l, dt.datetime(2026, 3, 5)) for i, l in enumerate(infected_b)],
        LINES_DDL,
    )
    points = landed.read_point_lines(everything)
    expected = sorted(
        map(
            tuple,
            contacts.contact_pairs(
                landed.points_of_kind(points, "people"), landed.points_of_kind(points, "infected")
            ).collect(),
        )
    )
    assert final == expected
    assert [tuple(r) for r in jobs.point_rejects_result(store).collect()] == [("people/a.csv", 4, "bad,1,1")]
    assert sorted(r["source_file"] for r in store.read("files", "source_file STRING, landed_at TIMESTAMP").collect()) == [
        "infected/a.csv",
        "infected/b.csv",
        "people/a.csv",
        "people/b.csv",
    ]


def test_backlog_of_small_files_is_one_batch(spark, scratch):
    landing = os.path.join(scratch, "landing")
    store = BatchStore(spark, os.path.join(scratch, "store"))
    # Made-up purchase files; the first one lands twice.
    header = "TransID,CustID,TransTotal,TransNumItems,TransDesc"
    for when, name in enumerate(["a", "b", "a", "c", "d"]):
        _land(spark, landing, f"purchases/{name}.csv", [header, f"{ord(name)},1,700.5,2,x"], when)
    stream = landed_line_stream(spark, {"purchases": landing})
    handler = jobs.high_value_purchases_handler(store)
    run_landing_job(stream, store, handler, checkpoint=os.path.join(scratch, "checkpoint"), available_now=True).awaitTermination()
    assert sorted(r.TransID for r in jobs.high_value_purchases_result(store).collect()) == [97, 98, 99, 100]
    assert list(store.committed("t1")) == [0]


def test_lines_are_not_shuffled_to_pick_first_deliveries(spark, scratch):
    times = [dt.datetime(2026, 3, day) for day in (1, 2)]
    batch = spark.createDataFrame([("a.csv", 1, "made up for this test", t) for t in times], LINES_DDL)
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, -1)
    try:
        accepted = accept_first_deliveries(BatchStore(spark, os.path.join(scratch, "store")), batch, 0)
        assert [r.landed_at for r in accepted.collect()] == times[:1]
        assert "SortMergeJoin" not in accepted._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(threshold, before)


def test_batch_store_skips_committed_batches(spark, scratch):
    store = BatchStore(spark, os.path.join(scratch, "store"))
    df = spark.createDataFrame([(1,)], "v INT")
    store.write(df, "t", 0)
    store.write(spark.createDataFrame([(2,)], "v INT"), "t", 0)  # a replay of batch 0
    store.write(spark.createDataFrame([(3,)], "v INT"), "t", 1)
    assert sorted(r[0] for r in store.read("t", "v INT").collect()) == [1, 3]
    assert [r[0] for r in store.read("t", "v INT", latest=True).collect()] == [3]
    assert [r[0] for r in store.read("t", "v INT", before=1).collect()] == [1]
