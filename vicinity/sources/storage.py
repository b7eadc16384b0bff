"""Where jobs keep what they store, and file-system checks through Hadoop.

Stored tables and lineage checkpoints go to the shared folder that the
cluster names in ``spark.checkpoint.dir`` (read from the session, never a
machine-local path on a cluster). Only a local-mode session without that
setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import posixpath
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; sets the SparkContext's
    checkpoint directory to it so that ``DataFrame.checkpoint`` works."""
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if configured:
        if not current:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current:
        return posixpath.dirname(current.rstrip("/"))
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="vicinity-")
    sc.setCheckpointDir(local)
    return local


def new_dir(spark: SparkSession, label: str) -> str:
    """A folder path under the shared folder that no earlier run used."""
    return posixpath.join(shared_dir(spark), "vicinity", f"{label}-{uuid.uuid4().hex[:12]}")


def stable_dir(spark: SparkSession, label: str) -> str:
    """A folder path under the shared folder that is the same on every run."""
    return posixpath.join(shared_dir(spark), "vicinity", label)


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path as it takes it."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = file_system(spark, path)
    return bool(fs.exists(jpath))


def child_paths(spark: SparkSession, path: str) -> list[str]:
    """Paths of the entries of a folder; none if it does not exist."""
    fs, jpath = file_system(spark, path)
    entries = fs.listStatus(jpath) if fs.exists(jpath) else []
    return [posixpath.join(path, entry.getPath().getName()) for entry in entries]


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a committed Spark write (its _SUCCESS marker)."""
    return path_exists(spark, posixpath.join(path, "_SUCCESS"))


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and cut its lineage."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to a new shared folder and read it back.

    Like :func:`checkpointed`, but later steps read only the columns they need.
    """
    path = new_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
