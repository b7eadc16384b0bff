"""Command-line runner: one query over a data folder, or one stream job.

    python -m vicinity list
    python -m vicinity run contact_pairs --data /tables --out /results/pairs [--format parquet|csv]
    python -m vicinity stream contact_pairs --feed points=/landing/points --root /state/pairs [--once]

``run`` evaluates a query and writes its rows to a new folder. ``stream``
starts a landing stream over one or more landing folders; with ``--once`` it
processes what has landed and stops, otherwise it keeps running. The session
is built from the settings that ``spark-submit`` (or the environment) passes.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from vicinity.plans import batch, jobs, session_report
from vicinity.streaming import jobs as stream_jobs
from vicinity.streaming.landing import BatchStore, job_folders, landed_line_stream, run_landing_job

BATCH_QUERIES = (
    "contact_pairs", "contact_ids", "contact_counts", "contact_counts_nonzero", "infected_people",
    "contact_pairs_with_distance", "infected_contact_matches", "contacts_per_person",
    "infected_without_contacts", "contact_density_by_cell", "contact_pairs_at_radius", "nearest_infected", "exposure_hops",
    "contact_clusters", "high_value_purchases", "purchase_stats_approx", "purchase_stats_exact",
    "young_customers", "customer_spend", "purchases_without_customer", "young_customers_without_purchases",
    "top_young_spenders", "spend_by_country", "purchase_total_quartiles", "read_point_files",
    "point_file_rejects", "point_file_report", "read_purchase_files", "purchase_file_rejects",
    "read_customer_files", "customer_file_rejects", "customer_file_report", "read_purchases_headerless",
    "redelivered_files", "resent_purchases", "purchase_file_report",
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    **{name: getattr(batch, name) for name in BATCH_QUERIES},
    "purchase_file_report_stored": jobs.purchase_file_report_job,
    "sample_infected": jobs.sample_infected_job,
    "flag_infected": jobs.flag_infected_job,
    "outbreak_scenario_job": jobs.outbreak_scenario_job,
    "current_purchases_job": jobs.current_purchases_job,
    "purchase_reports_job": jobs.purchase_reports_job,
    "new_contacts_by_day_job": jobs.new_contacts_by_day_job,
    "contact_pairs_job": jobs.contact_pairs_job,
    "contact_ids_job": jobs.contact_ids_job,
    "contact_counts_job": jobs.contact_counts_job,
    "contact_counts_nonzero_job": jobs.contact_counts_nonzero_job,
    "high_value_purchases_job": jobs.high_value_purchases_job,
    "purchase_stats_job": jobs.purchase_stats_job,
    "purchase_stats_exact_job": jobs.purchase_stats_exact_job,
    "customer_spend_job": jobs.customer_spend_job,
    "purchase_session_stats": session_report.purchase_session_stats,
    "purchase_session_spend": session_report.purchase_session_spend,
    "export_people_csv": jobs.export_people_csv,
    "export_purchases_csv": jobs.export_purchases_csv,
    "purchases_csv_header_as_data": jobs.purchases_csv_header_as_data,
}

STREAMS = {
    "high_value_purchases": (stream_jobs.high_value_purchases_handler, stream_jobs.high_value_purchases_result),
    "purchase_stats": (stream_jobs.purchase_stats_handler, stream_jobs.purchase_stats_result),
    "customer_spend": (stream_jobs.customer_spend_handler, stream_jobs.customer_spend_result),
    "contact_pairs": (stream_jobs.contact_pairs_handler, stream_jobs.contact_pairs_result),
    "contact_counts": (stream_jobs.contact_counts_handler, stream_jobs.contact_counts_result),
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="vicinity", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list query and stream names")
    run = sub.add_parser("run", help="run one query and store its rows")
    run.add_argument("query", choices=sorted(QUERIES))
    run.add_argument("--data", required=True, help="folder with one Parquet dataset per table")
    run.add_argument("--out", required=True, help="new folder for the result")
    run.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    stream = sub.add_parser("stream", help="run a landing stream job")
    stream.add_argument("job", choices=sorted(STREAMS))
    stream.add_argument("--feed", action="append", required=True, help="name=landing folder (repeatable)")
    stream.add_argument("--root", required=True, help="folder for the checkpoint and stored state")
    stream.add_argument("--files-per-trigger", type=int, default=16)
    stream.add_argument("--once", action="store_true", help="process what has landed, then stop")
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    if args.command == "list":
        print("queries:", " ".join(sorted(QUERIES)))
        print("streams:", " ".join(sorted(STREAMS)))
        return 0
    spark = SparkSession.builder.appName(f"vicinity-{getattr(args, 'query', None) or args.job}").getOrCreate()
    if args.command == "run":
        result = QUERIES[args.query](spark, args.data)
        writer = result.write.mode("errorifexists")
        if args.format == "csv":
            writer.option("header", True).csv(args.out)
        else:
            writer.parquet(args.out)
        return 0
    handler, _ = STREAMS[args.job]
    feeds = dict(item.split("=", 1) for item in args.feed)
    checkpoint, store_root = job_folders(args.root)
    store = BatchStore(spark, store_root)
    stream = landed_line_stream(spark, feeds, files_per_trigger=args.files_per_trigger)
    query = run_landing_job(stream, store, handler(store), checkpoint=checkpoint, available_now=args.once)
    query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
