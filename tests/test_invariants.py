"""Laws that tie the datasets and reports together, checked on the sf0.01 tables."""

from pyspark.sql import functions as F

from cabsight.plans import catalog


def test_dataset_laws(spark, sf001):
    counts = {r.dataset: r.row_count for r in catalog.dataset_row_counts(spark, sf001).collect()}
    assert counts["complete"] == counts["clean"] + counts["anomalies"]
    assert counts["joined"] == counts["clean"]
    assert counts["input"] >= counts["complete"]


def test_report_laws(spark, sf001):
    trips = {r.borough: r.trip_count for r in catalog.trips_per_borough_report(spark, sf001).collect()}
    revenue = {r.borough: r.trip_count for r in catalog.revenue_per_borough_report(spark, sf001).collect()}
    assert trips == revenue
    counts = {r.dataset: r.row_count for r in catalog.dataset_row_counts(spark, sf001).collect()}
    assert sum(trips.values()) == counts["joined"]
    labels = catalog.anomaly_counts_report(spark, sf001).agg(F.sum("count")).first()[0]
    assert labels >= counts["anomalies"]


def test_ingest_laws(spark, sf001):
    per_file = catalog.ingest_summary_per_file(spark, sf001).collect()
    total = catalog.ingest_summary(spark, sf001).first()
    assert all(r.data_lines == r.sent + r.skipped for r in per_file)
    assert (sum(r.sent for r in per_file), sum(r.skipped for r in per_file)) == (total.sent, total.skipped)
    reasons = catalog.rejected_lines_by_reason(spark, sf001).agg(F.sum("line_count")).first()[0]
    assert reasons == total.skipped
    assert catalog.ingest_trip_files(spark, sf001).count() == total.sent


def test_message_laws(spark, sf001):
    fates = {r.category: r.message_count for r in catalog.malformed_message_report(spark, sf001).collect()}
    assert sum(fates.values()) == catalog.decode_envelope(spark, sf001).count()
    assert fates["complete"] == catalog.drop_incomplete_trips(spark, sf001).count()
    assert fates["complete"] == catalog.clean_trips(spark, sf001).count() + catalog.anomalous_trips(spark, sf001).count()
