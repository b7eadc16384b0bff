"""End-to-end jobs from landed files to stored results.

The purchase chain hands tables over through storage, as separate jobs do:
T1 is stored once as CSV with a header, and the T2 and T3 jobs read it back
with its declared schema. The newest T1 that was stored completely from the
files landed so far is reused, so a rerun after a stop does not recompute it. Results go to new folders, and a
write fails rather than replace a folder that exists. Where a job replaces its earlier output, a pointer file
names the folder that counts (:mod:`vicinity.sources.versions`).

The contact jobs land the point files in one pass: every non-empty line of
each file's first delivery is parsed and written once, partitioned into good
rows and quarantined lines (with file and line number). The contact queries
then read the good rows back, so the landed text is scanned and parsed once
however many times the points are used.

Functions named ``*_job`` take a session and a data folder and return the
stored result read back; the others are the building blocks they use.
"""

from __future__ import annotations

import hashlib
import json
import os
import posixpath
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from vicinity.operators import contact_days, contacts, purchases, sampling
from vicinity.plans import purchase_merge
from vicinity.sources import csv_io, landed, versions
from vicinity.sources.csv_io import read_csv, write_csv
from vicinity.sources.storage import child_paths, is_complete, new_dir, stable_dir
from vicinity.sources.tables import PEOPLE_DDL, PEOPLE_STATUS_DDL, PURCHASES_DDL, load_table

T2_APPROX_DDL = "TransNumItems INT, MedianTotal FLOAT, MinTotal FLOAT, MaxTotal FLOAT"
T2_EXACT_DDL = "TransNumItems INT, MedianTotal DOUBLE, MinTotal FLOAT, MaxTotal FLOAT"
T3_DDL = "CustID BIGINT, Age INT, TotalNumItems BIGINT, TotalAmountSpent DOUBLE"
REPORT_SCHEMAS = {"T1": PURCHASES_DDL, "T2": T2_APPROX_DDL, "T3": T3_DDL}
REPORT_DDL = "source_file STRING, data_lines BIGINT, rejected_lines BIGINT, first_landed_at TIMESTAMP"


# -- building blocks -----------------------------------------------------------------


def store_high_value_purchases(purchase_lines: DataFrame, out_dir: str, threshold: float = 600) -> None:
    """Read landed purchase files, keep totals above ``threshold`` and store T1."""
    t1 = purchases.high_value_purchases(landed.read_purchase_lines(purchase_lines), threshold)
    write_csv(t1, out_dir, header=True)


def read_t1(spark: SparkSession, t1_dir: str) -> DataFrame:
    return read_csv(spark, t1_dir, PURCHASES_DDL)


def store_purchase_stats(spark: SparkSession, t1_dir: str, out_dir: str, *, exact: bool = False) -> None:
    """Read the stored T1 and store T2 (sketch or exact median, minimum, maximum)."""
    write_csv(purchases.purchase_stats(read_t1(spark, t1_dir), exact=exact), out_dir, header=True)


def store_customer_spend(spark: SparkSession, t1_dir: str, customers: DataFrame, out_dir: str) -> None:
    """Read the stored T1 and store T3 for the given customers."""
    write_csv(purchases.customer_spend(read_t1(spark, t1_dir), customers), out_dir, header=True)


def land_points(point_lines: DataFrame, out_dir: str) -> None:
    """Parse landed point files once into ``out_dir``: ``good=true`` holds
    ``(kind, id, x, y, status)``, ``good=false`` the quarantined lines as
    ``(source_file, line_no, line)``."""
    landed.sorted_point_lines(point_lines).write.mode("errorifexists").partitionBy("good").parquet(out_dir)


def _sorted_points(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(landed.SORTED_POINTS_DDL).parquet(out_dir)


def landed_points(spark: SparkSession, out_dir: str) -> DataFrame:
    """Good rows stored by :func:`land_points` (the filter prunes to their folder)."""
    return _sorted_points(spark, out_dir).where(F.col("good")).select("kind", "id", "x", "y", "status", "landed_at")


def quarantined_points(spark: SparkSession, out_dir: str) -> DataFrame:
    """Quarantined lines stored by :func:`land_points`."""
    return _sorted_points(spark, out_dir).where(~F.col("good")).select("source_file", "line_no", "line")


def store_purchase_file_report(purchase_lines: DataFrame, out_dir: str) -> None:
    """Store the loaded purchase rows under ``rows`` and, next to them, the
    per-file report under ``report``."""
    write_csv(landed.read_purchase_lines(purchase_lines), posixpath.join(out_dir, "rows"), header=True)
    write_csv(landed.purchase_file_report(purchase_lines), posixpath.join(out_dir, "report"), header=True)


# -- jobs over a data folder ------------------------------------------------------------


def _digest_text(text: str) -> str:
    return hashlib.sha1(text.encode()).hexdigest()[:16]


def _digest(path: str) -> str:
    return _digest_text(os.path.abspath(path))


def landed_state(*line_tables: DataFrame) -> str:
    """A short text that changes as soon as another file has landed: a digest of all deliveries and their line counts."""
    states = []
    for lines in line_tables:
        files = lines.groupBy("source_file", "landed_at").agg(F.count(F.lit(1)).alias("n"))
        states.append(tuple(files.agg(F.count(F.lit(1)), F.sum(F.xxhash64("source_file", "landed_at", "n").cast("decimal(38,0)"))).first()))
    return _digest_text(repr(states))


def _t1_folder(spark: SparkSession, data_dir: str) -> str:
    """Where T1 of the files that have landed in ``data_dir`` so far is stored."""
    return stable_dir(spark, f"T1-{_digest(data_dir)}-{landed_state(load_table(spark, data_dir, 'purchase_lines'))}")


def store_t1(spark: SparkSession, data_dir: str) -> str:
    """Store T1 in a new attempt folder and return it."""
    t1_dir = posixpath.join(_t1_folder(spark, data_dir), f"attempt-{time.time_ns():020d}")
    store_high_value_purchases(load_table(spark, data_dir, "purchase_lines"), t1_dir)
    return t1_dir


def stored_t1(spark: SparkSession, data_dir: str) -> str:
    """Folder of the newest complete T1 of the landed files; stores it first if there is none."""
    attempts = sorted(child_paths(spark, _t1_folder(spark, data_dir)), reverse=True)
    return next((path for path in attempts if is_complete(spark, path)), None) or store_t1(spark, data_dir)


def high_value_purchases_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_t1(spark, store_t1(spark, data_dir))


def purchase_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_dir(spark, "T2")
    store_purchase_stats(spark, stored_t1(spark, data_dir), out)
    return read_csv(spark, out, T2_APPROX_DDL)


def purchase_stats_exact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_dir(spark, "T2-exact")
    store_purchase_stats(spark, stored_t1(spark, data_dir), out, exact=True)
    return read_csv(spark, out, T2_EXACT_DDL)


def customer_spend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_dir(spark, "T3")
    customers = landed.read_customer_lines(load_table(spark, data_dir, "customer_lines"))
    store_customer_spend(spark, stored_t1(spark, data_dir), customers, out)
    return read_csv(spark, out, T3_DDL)


def purchase_file_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_dir(spark, "purchase-load")
    store_purchase_file_report(load_table(spark, data_dir, "purchase_lines"), out)
    return read_csv(spark, posixpath.join(out, "report"), REPORT_DDL)


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_dir(spark, "points")
    land_points(load_table(spark, data_dir, "point_lines"), out)
    return landed_points(spark, out)


def contact_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    pts = _points(spark, data_dir)
    return contacts.contact_pairs(landed.points_of_kind(pts, "people"), landed.points_of_kind(pts, "infected"))


def contact_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    pts = _points(spark, data_dir)
    return contacts.contact_ids(landed.points_of_kind(pts, "people"), landed.points_of_kind(pts, "infected"))


def contact_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return contacts.contact_counts(landed.status_points(_points(spark, data_dir)), ids_are_copies=False)


def contact_counts_nonzero_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return contacts.contact_counts_nonzero(landed.status_points(_points(spark, data_dir)))


def _replaced_csv(spark: SparkSession, data_dir: str, name: str, table: DataFrame, schema: str) -> DataFrame:
    """Store ``table`` as headerless CSV in place of what the job stored before, and read it back."""
    root = stable_dir(spark, f"{name}-{_digest(data_dir)}")
    return read_csv(spark, versions.replace(spark, root, lambda folder: write_csv(table, folder, header=False)), schema, header=False)


def sample_infected_job(spark: SparkSession, data_dir: str, k: int = 100, seed: int = 17) -> DataFrame:
    """Draw ``k`` people with replacement and store them in place of the last draw."""
    drawn = sampling.draw_with_replacement(load_table(spark, data_dir, "people"), k, seed)
    return _replaced_csv(spark, data_dir, "infected-sample", drawn, PEOPLE_DDL)


def flag_infected_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every person by membership in the infected ids and store the table in place of the last one."""
    flagged = sampling.flag_members(load_table(spark, data_dir, "people"), load_table(spark, data_dir, "infected"))
    return _replaced_csv(spark, data_dir, "people-status", flagged, PEOPLE_STATUS_DDL)


def store_scenario(people: DataFrame, root: str, k: int = 100, seed: int = 17) -> None:
    """Draw ``k`` people with replacement as infected, label everyone by that draw, and store both tables under ``root``.

    Both replace those of the previous scenario in one step; :func:`read_scenario` never mixes two draws.
    """
    spark = people.sparkSession

    def write(folder: str) -> None:
        infected = posixpath.join(folder, "infected")
        write_csv(sampling.draw_with_replacement(people.select("id", "x", "y"), k, seed), infected, header=False)
        drawn = read_csv(spark, infected, PEOPLE_DDL, header=False)
        write_csv(sampling.flag_members(people, drawn), posixpath.join(folder, "people"), header=False)

    versions.replace(spark, root, write)


def read_scenario(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The infected ``(id, x, y)`` and the labelled people ``(id, x, y, infected)`` of the current scenario."""
    folder = versions.current_folder(spark, root)
    infected = read_csv(spark, posixpath.join(folder, "infected"), PEOPLE_DDL, header=False)
    return infected, read_csv(spark, posixpath.join(folder, "people"), PEOPLE_STATUS_DDL, header=False)


def outbreak_scenario_job(spark: SparkSession, data_dir: str, k: int = 100, seed: int = 17) -> DataFrame:
    """Store a new scenario for the people of the folder and return its labelled people."""
    root = stable_dir(spark, f"scenario-{_digest(data_dir)}")
    store_scenario(load_table(spark, data_dir, "people"), root, k, seed)
    return read_scenario(spark, root)[1]


def current_purchases_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge purchase files that landed since the last run into the stored table and return it."""
    root = stable_dir(spark, f"current-purchases-{_digest(data_dir)}")
    purchase_merge.merge_files(load_table(spark, data_dir, "purchase_lines"), root)
    return purchase_merge.current_purchases(spark, root)


def purchase_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring T1, T2 and T3 up to date with the landed files and return their control totals."""
    root = stable_dir(spark, f"purchase-reports-{_digest(data_dir)}")
    return purchase_reports(load_table(spark, data_dir, "purchase_lines"), load_table(spark, data_dir, "customer_lines"), root)


def purchase_reports(purchase_lines: DataFrame, customer_lines: DataFrame, root: str) -> DataFrame:
    """``(report, num_rows, smallest, largest)`` of the T1, T2 and T3 stored under ``root``.

    All three belong to one run, named after the files that had landed. A run keeps a record of each report that it has
    stored, with the totals counted while writing. Stopped early, it goes on after the last record; once further files have
    landed, a new run renews all three. ``root`` points to the last run that finished (:func:`stored_reports`).
    """
    spark = purchase_lines.sparkSession
    run = f"run-{landed_state(purchase_lines, customer_lines)}"

    def store(name: str, table: Callable[[], DataFrame], smallest: str, largest: str) -> str:
        place = posixpath.join(root, run, name)
        if versions.get_current(spark, place) is None:
            folder, totals = versions.new_version(place), Observation()
            amounts = [f(c).cast("double").alias(n) for f, c, n in ((F.min, smallest, "smallest"), (F.max, largest, "largest"))]
            write_csv(table().observe(totals, F.count(F.lit(1)).alias("num_rows"), *amounts), folder)
            versions.set_current(spark, place, json.dumps({"folder": posixpath.basename(folder), **totals.get}))
        return posixpath.join(place, json.loads(versions.get_current(spark, place))["folder"])

    t1_dir = store("T1", lambda: purchases.high_value_purchases(landed.read_purchase_lines(purchase_lines)), "TransTotal", "TransTotal")
    store("T2", lambda: purchases.purchase_stats(read_t1(spark, t1_dir)), "MinTotal", "MaxTotal")
    spend = "TotalAmountSpent"
    store("T3", lambda: purchases.customer_spend(read_t1(spark, t1_dir), landed.read_customer_lines(customer_lines)), spend, spend)
    versions.set_current(spark, root, run)
    records = {name: json.loads(versions.get_current(spark, posixpath.join(root, run, name))) for name in REPORT_SCHEMAS}
    rows = [(name, r.get("num_rows", 0), r.get("smallest"), r.get("largest")) for name, r in records.items()]
    return spark.createDataFrame(rows, "report string, num_rows bigint, smallest double, largest double")


def stored_reports(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """T1, T2 and T3 of the last finished run of :func:`purchase_reports`."""
    run = versions.current_folder(spark, root)
    folders = {name: posixpath.join(run, name) for name in REPORT_SCHEMAS}
    current = {name: json.loads(versions.get_current(spark, place))["folder"] for name, place in folders.items()}
    return {name: read_csv(spark, posixpath.join(folders[name], current[name]), ddl) for name, ddl in REPORT_SCHEMAS.items()}


def new_contacts_by_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the point files, quarantine malformed lines, and count the contacts that became known per UTC day."""
    landed_day = F.date_from_unix_date(F.floor(F.unix_micros("landed_at") / 86_400_000_000).cast("int"))
    points = _points(spark, data_dir).select("kind", "id", "x", "y", landed_day.alias("day"))
    people, infected = (points.where(F.col("kind") == kind).drop("kind") for kind in ("people", "infected"))
    return contact_days.new_contacts_by_day(people, infected)


def purchase_tables(
    purchases_df: DataFrame, customers_df: DataFrame, out_dir: str | None = None, *, exact: bool = False
) -> dict[str, DataFrame]:
    """T1, T2 and T3 from typed purchase and customer tables.

    Without ``out_dir`` the three are lazy plans over the inputs. With it, each
    is stored as CSV with a header under ``out_dir/T1``, ``T2`` and ``T3``; T2
    and T3 are computed from the stored T1 read back, and the stored tables are
    returned.
    """
    t1 = purchases.high_value_purchases(purchases_df)
    if out_dir is None:
        return {
            "T1": t1,
            "T2": purchases.purchase_stats(t1, exact=exact),
            "T3": purchases.customer_spend(t1, customers_df),
        }
    spark = purchases_df.sparkSession
    t1_dir, t2_dir, t3_dir = (posixpath.join(out_dir, name) for name in ("T1", "T2", "T3"))
    write_csv(t1, t1_dir, header=True)
    store_purchase_stats(spark, t1_dir, t2_dir, exact=exact)
    store_customer_spend(spark, t1_dir, customers_df, t3_dir)
    return {
        "T1": read_t1(spark, t1_dir),
        "T2": read_csv(spark, t2_dir, T2_EXACT_DDL if exact else T2_APPROX_DDL),
        "T3": read_csv(spark, t3_dir, T3_DDL),
    }


def export_people_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the people table as headerless ``id,x,y`` CSV and read it back
    with the strict point reader, which fails on any malformed line."""
    out = new_dir(spark, "people-csv")
    write_csv(load_table(spark, data_dir, "people"), out, header=False)
    return csv_io.read_points_csv(spark, out)


def export_purchases_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the purchases table as CSV with a header and read it back typed."""
    out = new_dir(spark, "purchases-csv")
    write_csv(load_table(spark, data_dir, "purchases"), out, header=True, null="\\N")
    return read_csv(spark, out, PURCHASES_DDL, null="\\N")


def purchases_csv_header_as_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store purchases as CSV with one header line for all part files, then read them as if
    there was none: the header comes back as a row of NULL numbers.

    The header is a file of its own, so that the rows are written and read in parallel.
    """
    out = new_dir(spark, "purchases-csv-one-header")
    table = load_table(spark, data_dir, "purchases")
    parts = {"header": spark.createDataFrame([table.columns]), "rows": table}
    for name, part in parts.items():
        write_csv(part, posixpath.join(out, name), header=False)
    return csv_io.read_purchases_csv(spark, [posixpath.join(out, name) for name in parts], header=False)
