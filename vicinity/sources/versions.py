"""Results that a later run replaces as a whole.

Every run writes to folders of its own. Then one small file, ``CURRENT``, is
replaced by renaming, which tells readers in a single step where the result is
now. They never see half of one run and half of another, and a run that stops early
changes nothing. Folders of earlier runs are left alone, so that readers
can finish; whoever owns the storage may delete them.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

from vicinity.sources.storage import file_system, path_exists

POINTER = "CURRENT"


def set_current(spark: SparkSession, root: str, content: str) -> None:
    """Replace what ``root`` points to."""
    jvm = spark.sparkContext._jvm
    fs, target = file_system(spark, posixpath.join(root, POINTER))
    new = jvm.org.apache.hadoop.fs.Path(posixpath.join(root, f"{POINTER}-{uuid.uuid4().hex}"))
    out = fs.create(new)
    out.write(bytearray(content.encode()))
    out.close()
    rename = jvm.org.apache.hadoop.fs.Options.Rename
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    files.rename(new, target, options)


def get_current(spark: SparkSession, root: str) -> str | None:
    """What ``root`` points to, or None before the first run."""
    if not path_exists(spark, posixpath.join(root, POINTER)):
        return None
    fs, path = file_system(spark, posixpath.join(root, POINTER))
    stream = fs.open(path)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def new_version(root: str) -> str:
    """An unused folder below ``root``."""
    return posixpath.join(root, f"version-{uuid.uuid4().hex[:12]}")


def replace(spark: SparkSession, root: str, write: Callable[[str], None]) -> str:
    """Let ``write`` fill a new folder, make it the current one and return it."""
    folder = new_version(root)
    write(folder)
    set_current(spark, root, posixpath.basename(folder))
    return folder


def current_folder(spark: SparkSession, root: str) -> str:
    """The folder that the last finished :func:`replace` filled."""
    name = get_current(spark, root)
    if name is None:
        raise FileNotFoundError(f"nothing is stored under {root} yet")
    return posixpath.join(root, name)
