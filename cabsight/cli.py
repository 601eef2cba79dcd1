"""Command line: run the jobs with ``python -m cabsight`` or ``spark-submit``.

    python -m cabsight query revenue_per_borough --tables DIR [--show 20]
    python -m cabsight report revenue --datasets DIR --zones FILE.csv --out PATH
    python -m cabsight ingest --files 'DIR/*.tsv' --topic-capture PATH
    python -m cabsight stream --tables DIR --zones FILE.csv --out PATH [--once] [--trigger-secs 30]

``report`` reads what ``stream`` wrote (``--datasets``), or the trip archive of a table
folder (``--tables``). Zones come from the published CSV file (``--zones``) or from the
table folder. Topic options (``--servers``, ``--topic``) switch ``ingest`` and ``stream``
from a captured topic folder to a live Kafka topic.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame, SparkSession

from cabsight.operators import reports
from cabsight.operators.zones import with_zone
from cabsight.plans import catalog, jobs
from cabsight.plans.trips import TripSets, trip_sets
from cabsight.session import build_session
from cabsight.sources import kafka, tables
from cabsight.sources.files import read_dataset, read_line_files, read_zone_csv
from cabsight.streaming import catalog as stream_catalog
from cabsight.streaming.trip_stream import await_queries, run_until_any_stops, start_trip_stream, trigger_options


def _queries() -> dict:
    found = {}
    for module in (catalog, stream_catalog):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params == ["spark", "tables_dir"]:
                    found[name] = fn
    return found


def _zones(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return read_zone_csv(spark, args.zones) if args.zones else tables.read_zone_table(spark, args.tables)


def _archive(spark: SparkSession, args: argparse.Namespace) -> TripSets:
    return trip_sets(tables.read_trip_archive(spark, args.tables), _zones(spark, args))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cabsight", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    sub = parser.add_subparsers(dest="command", required=True)

    q = sub.add_parser("query", help="run one named query and print or save its result")
    q.add_argument("name", choices=sorted(_queries()))
    q.add_argument("--tables", required=True)
    q.add_argument("--show", type=int, default=20)
    q.add_argument("--out", help="write the result as Parquet here instead of printing it")

    r = sub.add_parser("report", help="write one of the three borough reports as CSV")
    r.add_argument("kind", choices=["trips", "revenue", "anomalies"])
    source = r.add_mutually_exclusive_group(required=True)
    source.add_argument("--datasets", help="folder that the stream command wrote")
    source.add_argument("--tables", help="folder holding the trip_archive and zone_lookup tables")
    r.add_argument("--zones", help="zone lookup as CSV; needed for anomalies with --datasets")
    r.add_argument("--out", required=True)

    i = sub.add_parser("ingest", help="type, validate and publish delivered trip files")
    source = i.add_mutually_exclusive_group(required=True)
    source.add_argument("--files", help="trip files, as a path or pattern that Spark reads")
    source.add_argument("--lines", help="folder holding the trip_lines table")
    i.add_argument("--topic-capture", help="append messages to this Parquet folder")
    i.add_argument("--servers")
    i.add_argument("--topic")

    s = sub.add_parser("stream", help="run the streaming job into clean/, joined/ and anomalies/")
    s.add_argument("--tables", help="folder with trip_messages (unless --servers) and zone_lookup (unless --zones)")
    s.add_argument("--zones", help="zone lookup as CSV")
    s.add_argument("--out", required=True)
    s.add_argument("--servers")
    s.add_argument("--topic")
    s.add_argument("--once", action="store_true", help="process what is there, then stop")
    s.add_argument("--trigger-secs", type=float, default=30)

    args = parser.parse_args(argv)
    if args.command == "stream" and not args.tables and not (args.servers and args.zones):
        parser.error("stream needs --tables, or both --servers and --zones")
    if args.command == "report" and args.kind == "anomalies" and args.datasets and not args.zones:
        parser.error("report anomalies needs --zones with --datasets")
    spark = build_session("cabsight", master=args.master)

    if args.command == "query":
        df = _queries()[args.name](spark, args.tables)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(args.show, truncate=False)
    elif args.command == "report":
        if args.kind == "anomalies":
            if args.datasets:
                flagged = with_zone(read_dataset(spark, args.datasets, "anomalies"), _zones(spark, args), "pu")
            else:
                flagged = _archive(spark, args).keyed(frame="anomalies")
            run = jobs.anomaly_counts_report(spark, reports.anomaly_labels(flagged), args.out)
            print(f"anomalous trips: {run.grand_total}, labels: {run.label_count}")
        else:
            joined = read_dataset(spark, args.datasets, "joined") if args.datasets else _archive(spark, args).keyed()
            job = jobs.trips_per_borough_report if args.kind == "trips" else jobs.revenue_per_borough_report
            print(f"rows read: {job(spark, joined, args.out).rows_read}")
    elif args.command == "ingest":
        lines = read_line_files(spark, args.files) if args.files else tables.read_trip_lines(spark, args.lines)
        if args.servers:
            def sink(msgs):
                kafka.publish(msgs, args.servers, args.topic)
        else:
            sink = jobs.parquet_topic_sink(args.topic_capture)
        run = jobs.ingest_trip_files(lines, sink)
        print(f"sent: {run.sent}, skipped: {run.skipped}")
    elif args.command == "stream":
        zones = _zones(spark, args)
        msgs = (kafka.read_topic(spark, args.servers, args.topic) if args.servers
                else tables.stream_table(spark, args.tables, "trip_messages"))
        trig = trigger_options(args.trigger_secs, available_now=args.once)
        queries = start_trip_stream(msgs, zones, args.out, trigger=trig)
        if args.once:
            await_queries(queries)
        else:
            run_until_any_stops(queries)
    return 0


if __name__ == "__main__":
    sys.exit(main())
