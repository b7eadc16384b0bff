"""Typed CSV sources and sinks.

Schemas are declared, never inferred. Point files have no header and are read
with ``FAILFAST``, so a malformed line stops the job; purchase and customer
files are read permissively, where a bad value becomes NULL. Writers keep
Spark's parallel part files unless one file is asked for, since
``coalesce(1)`` would also serialize the stage that feeds it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vicinity.sources.tables import CUSTOMERS_DDL, PEOPLE_DDL, PEOPLE_STATUS_DDL, PURCHASES_DDL

# Only a line feed ends a stored line; a carriage return inside text is text.
LINE_END = "\n"
# Stored timestamps keep their microseconds (Spark's CSV default keeps milliseconds).
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def read_points_csv(spark: SparkSession, path: str, *, with_status: bool = False) -> DataFrame:
    """Headerless ``id,x,y`` (or ``id,x,y,infected``) lines; malformed lines fail the read."""
    schema = PEOPLE_STATUS_DDL if with_status else PEOPLE_DDL
    return spark.read.csv(path, schema=schema, header=False, mode="FAILFAST", enforceSchema=True)


def read_purchases_csv(spark: SparkSession, path: str | list[str], *, header: bool = True) -> DataFrame:
    """Purchase rows; with ``header=False`` a header line is read as a data row of NULL numbers."""
    return spark.read.csv(path, schema=PURCHASES_DDL, header=header, mode="PERMISSIVE")


def read_customers_csv(spark: SparkSession, path: str, *, header: bool = True) -> DataFrame:
    """Customer rows, read like :func:`read_purchases_csv`."""
    return spark.read.csv(path, schema=CUSTOMERS_DDL, header=header, mode="PERMISSIVE")


def read_csv(spark: SparkSession, path: str, schema: str, *, header: bool = True, null: str = "") -> DataFrame:
    """Read a stored result back with its declared schema.

    ``null`` is what :func:`write_csv` wrote for NULL. With another text than the default, empty text and
    line feeds inside text come back too; each part file is then read by one task.
    """
    return spark.read.csv(
        path,
        schema=schema,
        header=header,
        mode="FAILFAST",
        timestampFormat=TIMESTAMP_FORMAT,
        lineSep=LINE_END,
        nullValue=null,
        multiLine=null != "",
    )


def write_csv(
    df: DataFrame,
    path: str,
    *,
    header: bool = True,
    mode: str = "errorifexists",
    single_file: bool = False,
    null: str = "",
) -> None:
    """Write ``df`` as CSV part files under ``path``.

    The default mode fails when ``path`` exists. ``single_file`` writes one
    part file (through one task), as small hand-off tables often want.
    """
    out = df.coalesce(1) if single_file else df
    # The writer's defaults would trim text.
    options = {"header": header, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    out.write.mode(mode).options(**options, timestampFormat=TIMESTAMP_FORMAT, lineSep=LINE_END, nullValue=null).csv(path)
