"""Batch jobs with side effects: observed counts, subtotals, partitioned writes, ingest publishing."""

import tempfile

from pyspark.sql import functions as F
from cabsight.plans import catalog
from cabsight.sources import tables


def test_partitioned_write_holds_every_clean_trip(spark, sf001):
    got = catalog.write_trips_by_pickup_date(spark, sf001)
    clean = catalog.archive_sets(spark, sf001).clean
    assert got.agg(F.sum("row_count")).first()[0] == clean.count()
    assert got.filter(F.col("pickup_date").isNull()).count() == 1


def test_empty_input_gives_empty_reports(spark):
    from cabsight.sources.tables import TABLE_SCHEMAS
    folder = tempfile.mkdtemp(prefix="empty-tables-")
    for name, schema in TABLE_SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    assert catalog.trips_per_borough_report(spark, folder).count() == 0
    assert catalog.revenue_per_borough_report(spark, folder).count() == 0
    assert catalog.anomaly_counts_report(spark, folder).count() == 0
    grand = catalog.anomaly_grand_total(spark, folder).first()
    assert (grand.anomalous_trips, grand.label_count) == (0, 0)
    assert {r.dataset: r.row_count for r in catalog.dataset_row_counts(spark, folder).collect()} == {
        "input": 0, "complete": 0, "clean": 0, "joined": 0, "anomalies": 0}
    assert catalog.ingest_summary(spark, folder).first() == (0, 0)
    assert catalog.write_trips_by_pickup_date(spark, folder).count() == 0
    assert {r.category: r.message_count for r in catalog.malformed_message_report(spark, folder).collect()} == {
        "null_payload": 0, "unparseable": 0, "incomplete": 0, "complete": 0}


def test_reports_are_written_in_report_order(spark, sf001):
    rows = catalog.trips_per_borough_report(spark, sf001).collect()
    assert [(r.trip_count, r.borough) for r in rows] == sorted(((r.trip_count, r.borough) for r in rows),
                                                               key=lambda x: (-x[0], x[1]))
    rows = catalog.revenue_per_borough_report(spark, sf001).collect()
    assert [r.borough for r in rows] == [r.borough for r in sorted(rows, key=lambda r: (-r.total_revenue, r.borough))]
    rows = catalog.anomaly_counts_report(spark, sf001).collect()
    assert rows == sorted(rows, key=lambda r: (r.borough, -r["count"], r.anomaly_type))
    rows = catalog.anomaly_counts_as_coded(spark, sf001).collect()
    assert rows == sorted(rows, key=lambda r: (-r["count"], r.anomaly_type))
