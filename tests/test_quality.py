"""Completeness gate, measures, rules, the split and labels on hand-written trips."""

import pytest
from pyspark.sql import functions as F

from cabsight.operators import quality, reports
from cabsight.plans.trips import annotate, trip_sets
from cabsight.schemas import ARCHIVE_SCHEMA, TRIP_COLUMNS

# A made-up trip; each test changes a few fields of it.
BASE = dict(vendor_id=1, pickup_datetime="1/15/2020 9:00", dropoff_datetime="1/15/2020 9:10",
            passenger_count=1, trip_distance=2.0, rate_code_id=1, store_and_fwd_flag="N",
            pu_location_id=4, do_location_id=7, payment_type=1, fare_amount=10.0, extra=0.0,
            mta_tax=0.5, tip_amount=2.0, tolls_amount=0.0, improvement_surcharge=0.3,
            total_amount=12.8, congestion_surcharge=0.0, kafka_timestamp=None)


def trips(spark, *changes):
    rows = []
    for i, ch in enumerate(changes):
        r = dict(BASE, **ch)
        rows.append(tuple(r[c] for c in TRIP_COLUMNS + ["kafka_timestamp"]))
    df = spark.createDataFrame(rows, ARCHIVE_SCHEMA)
    return df.withColumn("case", F.monotonically_increasing_id())


def annotated(spark, *changes):
    return {r["case"]: r for r in annotate(trips(spark, *changes)).collect()}


def test_base_trip_is_clean_with_measures(spark):
    (r,) = annotate(trips(spark, {})).collect()
    assert r.trip_duration_min == 10.0 and r.tip_pct == pytest.approx(20.0) and r.is_anomaly is False


@pytest.mark.parametrize("change", [
    dict(fare_amount=500.0, trip_distance=100.0, passenger_count=6, dropoff_datetime="1/15/2020 12:00"),
    dict(tip_amount=0.0, total_amount=0.0, dropoff_datetime="1/15/2020 9:01"),
    dict(tip_amount=None),
    dict(pickup_datetime="2020-01-15 09:00:00"),
    dict(tip_amount=float("nan")),
])
def test_bounds_and_unknowns_pass(spark, change):
    (r,) = annotate(trips(spark, change)).collect()
    assert r.is_anomaly is False


@pytest.mark.parametrize("change,label", [
    (dict(fare_amount=500.01), "fare_too_high"),
    (dict(fare_amount=0.0), "fare_zero_or_negative"),
    (dict(trip_distance=100.01), "distance_too_high"),
    (dict(trip_distance=0.0), "distance_zero_or_negative"),
    (dict(passenger_count=7), "too_many_passengers"),
    (dict(passenger_count=0), "no_passengers"),
    (dict(tip_amount=-0.01), "negative_tip"),
    (dict(total_amount=-0.01), "negative_total"),
    (dict(dropoff_datetime="1/15/2020 12:01"), "duration_too_long"),
    (dict(dropoff_datetime="1/15/2020 9:00"), "duration_too_short"),
    (dict(dropoff_datetime="1/15/2020 8:55"), "duration_too_short"),
])
def test_each_rule_fires_alone(spark, change, label):
    labels = reports.anomaly_labels(annotate(trips(spark, change)).filter("is_anomaly"))
    assert [r.anomaly_type for r in labels.collect()] == [label]


def test_as_coded_labels_never_say_too_short(spark):
    df = annotate(trips(spark, dict(dropoff_datetime="1/15/2020 9:00"),
                                dict(fare_amount=0.0, pickup_datetime="bad")))
    labels = reports.anomaly_labels(df.filter("is_anomaly"), quality.as_coded_rules(), quality.FALLBACK_LABEL,
                                    borough_col=None)
    got = sorted((r.anomaly_type, r.borough) for r in labels.collect())
    assert got == [("fare_zero_or_negative", "Unknown"), ("unknown_anomaly", "Unknown")]


def test_incomplete_rows_are_dropped(spark):
    df = trips(spark, dict(vendor_id=None), dict(fare_amount=float("nan")), dict(pickup_datetime=None),
               dict(pickup_datetime=""), dict(rate_code_id=None))
    kept = quality.drop_incomplete(df).count()
    assert kept == 2


def test_fare_zero_gives_zero_tip_pct(spark):
    (r,) = annotate(trips(spark, dict(fare_amount=0.0, tip_amount=5.0))).collect()
    assert r.tip_pct == 0.0 and r.is_anomaly


def test_split_is_disjoint_and_exhaustive(spark):
    zones = spark.createDataFrame([(4, "Manhattan", "Alphabet City", "Yellow Zone")],
                                  "location_id long, borough string, zone string, service_zone string")
    df = trips(spark, {}, dict(fare_amount=0.0), dict(tip_amount=None), dict(fare_amount=0.0, trip_distance=0.0))
    sets = trip_sets(df, zones, keep=["case"])
    clean = {r.case for r in sets.clean.collect()}
    anom = {r.case for r in sets.anomalies.collect()}
    assert not clean & anom and len(clean | anom) == 4
    joined = sets.joined().collect()
    assert len(joined) == len(clean)
    assert {(r.pu_borough, r.do_borough) for r in joined} == {("Manhattan", None)}
    grand = reports.anomaly_grand_total(sets.flagged).first()
    assert (grand.anomalous_trips, grand.label_count) == (2, 3)
