"""Typed Parquet tables and their schemas.

Each table is one Parquet dataset named ``<name>.parquet`` under a data
folder. Reads are lazy; callers project and filter, and Catalyst pushes both
into the scan.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

PEOPLE_DDL = "id BIGINT, x INT, y INT"
PEOPLE_STATUS_DDL = "id BIGINT, x INT, y INT, infected STRING"
CUSTOMERS_DDL = "ID BIGINT, Name STRING, Age INT, CountryCode INT, Salary FLOAT"
PURCHASES_DDL = "TransID BIGINT, CustID BIGINT, TransTotal FLOAT, TransNumItems INT, TransDesc STRING"
LINES_DDL = "source_file STRING, line_no BIGINT, line STRING, landed_at TIMESTAMP"

TABLE_DDL = {
    "people": PEOPLE_DDL,
    "infected": PEOPLE_DDL,
    "people_status": PEOPLE_STATUS_DDL,
    "customers": CUSTOMERS_DDL,
    "purchases": PURCHASES_DDL,
    "point_lines": LINES_DDL,
    "customer_lines": LINES_DDL,
    "purchase_lines": LINES_DDL,
}


def table_path(data_dir: str, name: str) -> str:
    return posixpath.join(data_dir, f"{name}.parquet")


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``, projected to its declared columns."""
    df = spark.read.parquet(table_path(data_dir, name))
    ddl = TABLE_DDL.get(name)
    if ddl is None:
        return df
    columns = [part.strip().split(" ")[0] for part in ddl.split(",")]
    return df.select(*columns)
