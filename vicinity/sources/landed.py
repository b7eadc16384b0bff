"""Landed CSV files, held as one row per text line.

A line table has ``source_file``, ``line_no`` (1-based), ``line`` (without its
line break) and ``landed_at``. A file can be delivered more than once, each
time identically, so every reader first keeps the earliest delivery of each
file: a small per-file aggregate joined back on ``(source_file, landed_at)``.
That join has one row per file on its small side, so Catalyst may broadcast it
after checking its size, or shuffle both sides by file when it is too large.

Then a trailing carriage return is dropped, empty lines are skipped, and the
line is split at every comma (there is no quoting). Readers come in pairs: the
typed rows, and the rejected lines with their file and line number, so that
nothing is dropped silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vicinity.operators.joins import splittable_join
from vicinity.operators.spatial import fits_broadcast
from vicinity.functions.parsing import (
    empty_to_null,
    field,
    invalid_decimal,
    invalid_integer,
    is_blank,
    is_integer_text,
    parse_decimal,
    parse_integer,
    split_fields,
    strip_line_end,
)

POINT_KINDS = {"people": 3, "infected": 3, "people-some-infected": 4}
PURCHASE_FIELDS = ("TransID", "CustID", "TransTotal", "TransNumItems", "TransDesc")
CUSTOMER_FIELDS = ("ID", "Name", "Age", "CountryCode", "Salary")


def first_deliveries(lines: DataFrame) -> DataFrame:
    """Lines of the earliest delivery of each file.

    A short list of files is sent to the scan, so that no text is shuffled. A
    longer one is joined in a way that can split a very large file over tasks.
    """
    return of_deliveries(lines, lines.groupBy("source_file").agg(F.min("landed_at").alias("landed_at")))


def of_deliveries(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Lines of the given deliveries ``(source_file, landed_at)``."""
    if fits_broadcast(deliveries):
        return lines.join(F.broadcast(deliveries), ["source_file", "landed_at"], "left_semi")
    return splittable_join(lines, deliveries, ["source_file", "landed_at"], "left_semi")


def clean_lines(lines: DataFrame, *, once: bool = True, keep_empty: bool = False) -> DataFrame:
    """Lines of each file once (when ``once``), carriage return dropped, empty
    lines skipped (unless ``keep_empty``), with their comma-split ``fields``."""
    src = first_deliveries(lines) if once else lines
    text = strip_line_end(F.col("line"))
    cleaned = src.select("source_file", "line_no", "landed_at", text.alias("line"))
    return (cleaned if keep_empty else cleaned.where(F.col("line") != "")).withColumn("fields", split_fields(F.col("line")))


def _file_report(lines: DataFrame, data: Column, rejected: Column, *more: Column) -> DataFrame:
    """One row per file, also for files of empty lines."""
    data = data & (F.col("line") != "")
    return lines.groupBy("source_file").agg(
        *more,
        F.count(F.when(data, F.lit(1))).alias("data_lines"),
        F.count(F.when(data & rejected, F.lit(1))).alias("rejected_lines"),
        F.min("landed_at").alias("first_landed_at"),
    )


def file_kind(source_file: Column) -> Column:
    """Name of the folder that holds the file."""
    return F.regexp_extract(source_file, r"([^/]+)/[^/]*$", 1)


# -- points ------------------------------------------------------------------


def _point_checks(df: DataFrame) -> DataFrame:
    kind = file_kind(F.col("source_file"))
    expected = F.coalesce(
        *[F.when(kind == F.lit(k), F.lit(n)) for k, n in POINT_KINDS.items()], F.lit(None).cast("int")
    )
    fid, fx, fy = field(F.col("fields"), 0), field(F.col("fields"), 1), field(F.col("fields"), 2)
    ok = (
        expected.isNotNull()
        & (F.size("fields") == expected)
        & is_integer_text(fid)
        & fid.try_cast("bigint").isNotNull()
        & (is_blank(fx) | fx.try_cast("int").isNotNull() & is_integer_text(fx))
        & (is_blank(fy) | fy.try_cast("int").isNotNull() & is_integer_text(fy))
    )
    return df.withColumn("kind", kind).withColumn("_ok", F.coalesce(ok, F.lit(False)))


def _point_values(f: Column) -> list[Column]:
    return [
        parse_integer(field(f, 0), "bigint").alias("id"),
        parse_integer(field(f, 1), "int").alias("x"),
        parse_integer(field(f, 2), "int").alias("y"),
        F.when(F.col("kind") == "people-some-infected", empty_to_null(field(f, 3))).alias("status"),
    ]


def read_point_lines(lines: DataFrame, *, once: bool = True) -> DataFrame:
    """Well-formed point lines as ``(kind, id, x, y, status)``.

    ``people`` and ``infected`` files hold ``id,x,y``; ``people-some-infected``
    files hold ``id,x,y,status``. A line is well formed when it has exactly its
    kind's number of fields, an integer id, and x and y each an integer or
    empty (NULL). Status is kept exactly as written, empty being NULL.
    """
    checked = _point_checks(clean_lines(lines, once=once)).where(F.col("_ok"))
    return checked.select("kind", *_point_values(F.col("fields")))


def sorted_point_lines(lines: DataFrame, *, once: bool = True) -> DataFrame:
    """Every non-empty point line once, either parsed or set aside.

    Columns ``kind, id, x, y, status`` are filled for well-formed lines and
    ``source_file, line_no, line`` for the others; ``good`` tells which, and
    ``landed_at`` when the file first landed. One
    pass over the text serves both the loaded rows and the quarantine.
    """
    checked = _point_checks(clean_lines(lines, once=once))
    good = F.col("_ok")
    return checked.select(
        F.when(good, F.col("kind")).alias("kind"),
        *[F.when(good, v).alias(n) for v, n in zip(_point_values(F.col("fields")), ["id", "x", "y", "status"])],
        F.when(~good, F.col("source_file")).alias("source_file"),
        F.when(~good, F.col("line_no")).alias("line_no"),
        F.when(~good, F.col("line")).alias("line"),
        "landed_at",
        good.alias("good"),
    )


def point_file_report(lines: DataFrame) -> DataFrame:
    """Per distinct point file: its kind, non-empty lines, quarantined lines
    and first landing."""
    checked = _point_checks(clean_lines(lines, keep_empty=True))
    return _file_report(checked, F.lit(True), ~F.col("_ok"), F.first("kind").alias("kind"))


def point_line_rejects(lines: DataFrame) -> DataFrame:
    """Non-empty point lines that do not fit their file's schema."""
    return _point_checks(clean_lines(lines)).where(~F.col("_ok")).select("source_file", "line_no", "line")


SORTED_POINTS_DDL = (
    "kind STRING, id BIGINT, x INT, y INT, status STRING, source_file STRING, line_no BIGINT, line STRING, "
    "landed_at TIMESTAMP, good BOOLEAN"
)


def points_of_kind(points: DataFrame, kind: str) -> DataFrame:
    """``(id, x, y)`` rows of one file kind."""
    return points.where(F.col("kind") == kind).select("id", "x", "y")


def status_points(points: DataFrame) -> DataFrame:
    """Rows of ``people-some-infected`` files as ``(id, x, y, infected)``."""
    return points.where(F.col("kind") == "people-some-infected").select(
        "id", "x", "y", F.col("status").alias("infected")
    )


# -- purchases and customers ---------------------------------------------------


def _data_lines(lines: DataFrame, header: bool, once: bool = True) -> DataFrame:
    df = clean_lines(lines, once=once)
    return df.where(F.col("line_no") > 1) if header else df


def parse_purchases(df: DataFrame, *keep: str) -> DataFrame:
    """Typed purchases from lines with ``fields``, and the columns to ``keep``."""
    f = F.col("fields")
    return df.select(
        parse_integer(field(f, 0), "bigint").alias("TransID"),
        parse_integer(field(f, 1), "bigint").alias("CustID"),
        parse_decimal(field(f, 2), "float").alias("TransTotal"),
        parse_integer(field(f, 3), "int").alias("TransNumItems"),
        empty_to_null(field(f, 4)).alias("TransDesc"),
        *keep,
    )


def read_purchase_lines(lines: DataFrame, *, header: bool = True, once: bool = True) -> DataFrame:
    """Purchase rows from landed purchase files.

    With ``header`` the first line of each file is skipped; without it, the
    header becomes a row of NULL numbers. Empty or invalid values are NULL,
    missing trailing fields are NULL and extra fields are ignored.
    """
    return parse_purchases(_data_lines(lines, header, once))


def _purchase_reject(fields: Column) -> Column:
    return (
        (F.size(fields) != 5)
        | invalid_integer(field(fields, 0))
        | invalid_integer(field(fields, 1))
        | invalid_decimal(field(fields, 2))
        | invalid_integer(field(fields, 3))
    )


def purchase_line_rejects(lines: DataFrame) -> DataFrame:
    """Purchase data lines that break the five-field schema."""
    return (
        _data_lines(lines, header=True)
        .where(_purchase_reject(F.col("fields")))
        .select("source_file", "line_no", "line")
    )


def purchase_file_report(lines: DataFrame) -> DataFrame:
    """Per distinct purchase file: data lines, rejected lines, first landing."""
    return _file_report(clean_lines(lines, keep_empty=True), F.col("line_no") > 1, _purchase_reject(F.col("fields")))


def parse_customers(df: DataFrame) -> DataFrame:
    f = F.col("fields")
    return df.select(
        parse_integer(field(f, 0), "bigint").alias("ID"),
        empty_to_null(field(f, 1)).alias("Name"),
        parse_integer(field(f, 2), "int").alias("Age"),
        parse_integer(field(f, 3), "int").alias("CountryCode"),
        parse_decimal(field(f, 4), "float").alias("Salary"),
    )


def read_customer_lines(lines: DataFrame, *, header: bool = True, once: bool = True) -> DataFrame:
    """Customer rows from landed customer files (same rules as purchases)."""
    return parse_customers(_data_lines(lines, header, once))


def _customer_reject(f: Column) -> Column:
    return (
        (F.size(f) != 5)
        | invalid_integer(field(f, 0))
        | invalid_integer(field(f, 2))
        | invalid_integer(field(f, 3))
        | invalid_decimal(field(f, 4))
    )


def customer_line_rejects(lines: DataFrame) -> DataFrame:
    """Customer data lines that break the five-field schema."""
    return (
        _data_lines(lines, header=True)
        .where(_customer_reject(F.col("fields")))
        .select("source_file", "line_no", "line")
    )


def customer_file_report(lines: DataFrame) -> DataFrame:
    """Per distinct customer file: data lines, rejected lines, first landing."""
    return _file_report(clean_lines(lines, keep_empty=True), F.col("line_no") > 1, _customer_reject(F.col("fields")))


# -- deliveries ------------------------------------------------------------------


def redelivered_files(*line_tables: DataFrame) -> DataFrame:
    """Files delivered at least twice (distinct landing times), with first and last landing."""
    deliveries = None
    for t in line_tables:
        d = t.select("source_file", "landed_at").distinct()
        deliveries = d if deliveries is None else deliveries.unionByName(d)
    return (
        deliveries.distinct()
        .groupBy("source_file")
        .agg(
            F.count(F.lit(1)).alias("n_deliveries"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
        .where(F.col("n_deliveries") >= 2)
    )


def resent_purchases(lines: DataFrame) -> DataFrame:
    """Purchase ids found in two or more distinct files, with the earliest and
    latest landing of those files.

    Every delivery of a file holds the same lines, so the landing times seen
    on a purchase's line are exactly its file's deliveries; no file-level join
    is needed. Both aggregations combine before the shuffle.
    """
    df = clean_lines(lines, once=False).where(F.col("line_no") > 1)
    tid = field(F.col("fields"), 0)
    per_file = (
        df.where(is_integer_text(tid))
        .select(tid.try_cast("bigint").alias("TransID"), "source_file", "landed_at")
        .where(F.col("TransID").isNotNull())
        .groupBy("TransID", "source_file")
        .agg(F.min("landed_at").alias("first"), F.max("landed_at").alias("last"))
    )
    return (
        per_file.groupBy("TransID")
        .agg(
            F.count(F.lit(1)).alias("n_files"),
            F.min("first").alias("first_landed_at"),
            F.max("last").alias("last_landed_at"),
        )
        .where(F.col("n_files") >= 2)
    )
