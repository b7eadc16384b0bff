"""One current row per purchase, kept up to date as purchase files land.

The table is stored in hash buckets of ``TransID``. A run reads only files that
it has not merged yet, and rewrites only buckets that they touch. The pointer file of
:mod:`vicinity.sources.versions` names the folder of every bucket, so readers see either all of
a run or nothing. A row remembers where it came from, so files may be merged in any order.
"""

from __future__ import annotations

import json
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vicinity.operators.joins import splittable_join
from vicinity.sources import landed, versions
from vicinity.sources.storage import stored
from vicinity.sources.tables import PURCHASES_DDL

#: Choose it so that a bucket is about a gigabyte; a stored table keeps the number it began with.
BUCKETS = 16

ORIGIN = ("landed_at", "source_file", "line_no")
ROWS_DDL = f"{PURCHASES_DDL}, landed_at TIMESTAMP, source_file STRING, line_no BIGINT"
FILES_DDL = "source_file STRING, landed_at TIMESTAMP, n_lines BIGINT"


def _newest(rows: DataFrame) -> DataFrame:
    """Per purchase the row that landed last (ties: the greater file name, then line number)."""
    others = [c for c in rows.columns if c not in ("bucket", "TransID", *ORIGIN)]
    newest = rows.groupBy("bucket", "TransID").agg(F.max(F.struct(*ORIGIN, *others)).alias("row"))
    return newest.select("bucket", "TransID", *[f"row.{c}" for c in (*others, *ORIGIN)])


def _state(spark: SparkSession, root: str) -> dict | None:
    content = versions.get_current(spark, root)
    return json.loads(content) if content else None


def _rows(spark: SparkSession, root: str, folders: dict[str, str]) -> DataFrame:
    """Stored rows of the given buckets."""
    paths = [posixpath.join(root, version, "rows", f"bucket={bucket}") for bucket, version in folders.items()]
    return spark.read.schema(ROWS_DDL).parquet(*paths) if paths else spark.createDataFrame([], ROWS_DDL)


def merge_files(purchase_lines: DataFrame, root: str, buckets: int = BUCKETS) -> list[int]:
    """Merge files that are not yet in the table stored under ``root``; returns the buckets that were rewritten.

    Rows without a ``TransID`` are set aside (:func:`set_aside`). If a file that was merged is no longer among the landed
    ones, or has another landing time or length, the table is built anew from what is there.
    """
    spark = purchase_lines.sparkSession
    deliveries = purchase_lines.groupBy("source_file", "landed_at").agg(F.count(F.lit(1)).alias("n_lines"))
    first = deliveries.groupBy("source_file").agg(F.min(F.struct("landed_at", "n_lines")).alias("first"))
    files = stored(first.select("source_file", "first.*"), "landed-files")
    state = _state(spark, root)
    keys = ["source_file", "landed_at", "n_lines"]
    if state:
        merged = spark.read.schema(FILES_DDL).parquet(posixpath.join(root, state["files"], "files"))
        if not splittable_join(merged, files, keys, "left_anti").isEmpty():
            state = None
    new = splittable_join(files, merged, keys, "left_anti") if state else files
    state = state or {"buckets": {}, "set_aside": [], "n": buckets}
    if new.isEmpty() and "files" in state:
        return []

    lines = landed.clean_lines(landed.of_deliveries(purchase_lines, new.select("source_file", "landed_at")), once=False)
    rows = landed.parse_purchases(lines.where("line_no > 1"), *ORIGIN)
    bucket = F.pmod(F.xxhash64("TransID"), F.lit(state["n"])).cast("int")
    incoming = stored(_newest(rows.where("TransID is not null").withColumn("bucket", bucket)), "new-purchases")
    touched = sorted(r.bucket for r in incoming.select("bucket").distinct().collect())

    folder = versions.new_version(root)
    version = posixpath.basename(folder)
    if touched:
        before = _rows(spark, root, {b: v for b, v in state["buckets"].items() if int(b) in touched}).withColumn("bucket", bucket)
        together = before.unionByName(incoming).repartition(len(touched), "bucket")
        _newest(together).write.partitionBy("bucket").parquet(posixpath.join(folder, "rows"))
    rows.where("TransID is null").write.parquet(posixpath.join(folder, "set-aside"))
    files.write.parquet(posixpath.join(folder, "files"))
    after = {
        "n": state["n"],
        "files": version,
        "buckets": state["buckets"] | {str(b): version for b in touched},
        "set_aside": [*state["set_aside"], version],
    }
    versions.set_current(spark, root, json.dumps(after))
    return touched


def current_purchases(spark: SparkSession, root: str) -> DataFrame:
    """The stored table: one row per purchase, and the file that it came from."""
    rows = _rows(spark, root, _state(spark, root)["buckets"])
    return rows.select("TransID", "CustID", "TransTotal", "TransNumItems", "TransDesc", "source_file")


def set_aside(spark: SparkSession, root: str) -> DataFrame:
    """Rows without a ``TransID``, with their file and line number, for review."""
    paths = [posixpath.join(root, version, "set-aside") for version in _state(spark, root)["set_aside"]]
    return spark.read.schema(ROWS_DDL).parquet(*paths)
