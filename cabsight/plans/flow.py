"""The whole flow: trip files on disk to topic, streaming datasets and borough reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabsight.operators import reports
from cabsight.operators.zones import with_zone
from cabsight.plans import jobs
from cabsight.sources.files import read_line_files, read_zone_csv
from cabsight.sources.tables import stream_table, table_path
from cabsight.streaming.catalog import run_trip_stream


def trip_files_to_reports(spark: SparkSession, trip_files: str, zone_csv: str, base: str) -> DataFrame:
    """Ingest trip files, stream them into datasets below ``base`` and report over these datasets.

    Returns the rows of the three reports, told apart by ``report``; columns
    that a report lacks are NULL. Each report is also a headed CSV file in
    ``base``/reports.
    """
    jobs.ingest_trip_files(read_line_files(spark, trip_files),
                           jobs.parquet_topic_sink(table_path(base, "trip_messages")))
    zones = read_zone_csv(spark, zone_csv)
    written = run_trip_stream(spark, stream_table(spark, base, "trip_messages"), zones, f"{base}/datasets")
    labels = reports.anomaly_labels(with_zone(written["anomalies"], zones, "pu"))
    found = {
        "trips_per_borough": jobs.trips_per_borough_report(
            spark, written["joined"], f"{base}/reports/trips_per_borough").report,
        "revenue_per_borough": jobs.revenue_per_borough_report(
            spark, written["joined"], f"{base}/reports/revenue_per_borough").report,
        "anomaly_counts": jobs.anomaly_counts_report(
            spark, labels, f"{base}/reports/anomaly_counts").counts.withColumnRenamed("count", "trip_count"),
    }
    sums = ["total_revenue", "total_fares", "total_tips", "avg_revenue_per_trip"]
    types = {"borough": "string", "anomaly_type": "string", "trip_count": "long", **dict.fromkeys(sums, "double")}
    out = None
    for name, df in found.items():
        rows = df.select(F.lit(name).alias("report"), *[
            (F.col(c) if c in df.columns else F.lit(None)).cast(t).alias(c) for c, t in types.items()])
        out = rows if out is None else out.unionByName(rows)
    return out
