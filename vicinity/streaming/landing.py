"""Consuming landed files as an unbounded stream.

Landed files arrive in a folder as line tables (``source_file, line_no,
line, landed_at``), one file per delivery. Spark's file stream source reads
each path once, oldest modification time first, and records its progress in
the query's checkpoint. Each micro-batch then goes through
:func:`accept_first_deliveries`, which keeps only files never accepted
before: a later delivery of the same file is ignored.

Outputs are written per micro-batch by :class:`BatchStore` into
``<root>/<name>/batch=<id>/attempt=<uuid>``, and only attempts with Spark's
commit marker are read. A batch that Spark replays after a stop finds its
committed output and writes nothing, so a restart neither loses nor repeats
rows, and nothing is ever deleted.
"""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vicinity.sources.landed import of_deliveries
from vicinity.sources.tables import LINES_DDL

FILES_DDL = "source_file STRING, landed_at TIMESTAMP"
#: A micro-batch takes about this many bytes of files from each feed.
BATCH_BYTES = 128 * 1024 * 1024


class BatchStore:
    """Per-micro-batch tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return jvm, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def committed(self, name: str) -> dict[int, str]:
        """Committed output folder of every batch of table ``name``."""
        jvm, fs = self._fs()
        pattern = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}/batch=*/attempt=*/_SUCCESS")
        found: dict[int, str] = {}
        for status in fs.globStatus(pattern) or []:
            folder = status.getPath().getParent().toString()
            m = re.search(r"batch=(\d+)/attempt=", folder)
            batch = int(m.group(1))
            if batch not in found or folder < found[batch]:
                found[batch] = folder
        return found

    def write(self, df: DataFrame, name: str, batch_id: int, partition_by: list[str] | None = None) -> None:
        """Store ``df`` as batch ``batch_id`` of ``name`` unless that batch is
        already committed; ``partition_by`` lays it out in folders by value."""
        if batch_id in self.committed(name):
            return
        path = f"{self.root}/{name}/batch={batch_id}/attempt={uuid.uuid4().hex}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)

    def read(
        self,
        name: str,
        ddl: str,
        *,
        before: int | None = None,
        only: int | None = None,
        latest: bool = False,
    ) -> DataFrame:
        """Rows of the committed batches of ``name`` (all, those before a batch,
        one batch, or the latest one)."""
        batches = self.committed(name)
        chosen = sorted(batches)
        if before is not None:
            chosen = [b for b in chosen if b < before]
        if only is not None:
            chosen = [b for b in chosen if b == only]
        if latest and chosen:
            chosen = chosen[-1:]
        if not chosen:
            return self.spark.createDataFrame([], ddl)
        columns = [part.strip().split(" ")[0] for part in ddl.split(",")]
        # One base path for all batches, so partition folders (if any) are read consistently.
        reader = self.spark.read.schema(ddl).option("basePath", f"{self.root}/{name}")
        return reader.parquet(*[batches[b] for b in chosen]).select(*columns)


def landed_line_stream(spark: SparkSession, feeds: dict[str, str], files_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame of landed line files; ``feeds`` maps a feed name to
    its landing folder, and each line carries its feed name in ``feed``.

    A micro-batch takes files, oldest first, up to ``BATCH_BYTES`` of each feed, so the
    number of batches follows the volume of a backlog, not the number of its files.
    ``files_per_trigger`` limits their number instead.
    """
    limit = ("maxFilesPerTrigger", files_per_trigger) if files_per_trigger else ("maxBytesPerTrigger", BATCH_BYTES)
    streams = [
        spark.readStream.schema(LINES_DDL)
        .option(*limit)
        .option("maxFileAge", "365000d")
        .parquet(folder)
        .withColumn("feed", F.lit(name))
        for name, folder in feeds.items()
    ]
    out = streams[0]
    for s in streams[1:]:
        out = out.unionByName(s)
    return out


def accept_first_deliveries(store: BatchStore, batch: DataFrame, batch_id: int) -> DataFrame:
    """Lines of this micro-batch that belong to the accepted delivery of their file.

    A file's delivery is accepted when it is the first to arrive; it is named by
    its landing time and may go on in later micro-batches. Newly accepted
    deliveries are recorded in the ``files`` ledger first and read back, so a
    replayed batch makes the same decision.
    """
    deliveries = batch.groupBy("source_file").agg(F.min("landed_at").alias("landed_at"))
    earlier = store.read("files", FILES_DDL, before=batch_id)
    fresh = deliveries.join(earlier.select("source_file"), "source_file", "left_anti")
    store.write(fresh, "files", batch_id)
    accepted = store.read("files", FILES_DDL, before=batch_id + 1)
    return of_deliveries(batch, accepted)


def run_landing_job(
    stream: DataFrame,
    store: BatchStore,
    handle: Callable[[DataFrame, int], None],
    *,
    checkpoint: str,
    available_now: bool = False,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Start a streaming query that feeds each micro-batch's first-delivery
    lines to ``handle(lines, batch_id)``.

    ``available_now`` processes what has landed and stops; otherwise the query
    keeps running on a processing-time trigger.
    """

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        handle(accept_first_deliveries(store, batch, batch_id), batch_id)

    writer = stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def job_folders(root: str) -> tuple[str, str]:
    """Checkpoint and store folders of a streaming job rooted at ``root``."""
    return posixpath.join(root, "checkpoint"), posixpath.join(root, "store")
