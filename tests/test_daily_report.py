"""The stored daily report, refreshed night by night, and trips that were never published."""

import glob
from datetime import timedelta

from pyspark.sql import functions as F

from cabsight.operators.messages import decode_envelope, parse_messages, unpublished_trips
from cabsight.plans import catalog, daily_report
from cabsight.plans.trips import annotate
from cabsight.schemas import TRIP_SCHEMA
from cabsight.session import fresh_dir
from cabsight.sources import tables
from tests.helpers import bag
from tests.test_zone_activity import DAY, _payload


def test_nights_repeats_and_a_single_run_agree(spark, sf0001):
    zones = tables.read_zone_table(spark, sf0001)
    trip = lambda zone, day, fleet: _payload(zone, DAY + timedelta(days=day), fleet=fleet)
    rows = [  # arrival day, payload
        (0, trip(4, 0, 1)), (0, trip(4, 0, 2)), (0, trip(999, 0, 3)), (1, trip(4, 0, 1)),  # a copy on the next day
        (1, trip(4, 1, 4)), (2, trip(4, 0, 5)), (2, trip(4, 0, 5)), (2, None), (2, _payload(4, None)), (3, trip(4, 0, 4)),
        (3, trip(4, 1, 4))]
    feed = spark.createDataFrame([(0, i, p, DAY + timedelta(days=d, hours=i)) for i, (d, p) in enumerate(rows)],
                                 tables.TABLE_SCHEMAS["live_messages"])
    first = DAY.date()
    nights = [(first + timedelta(i), first + timedelta(i + 1)) for i in range(4)]
    path = fresh_dir(spark, "nights")
    for i, night in enumerate(nights):
        daily_report.refresh_daily_report(feed, zones, path, *night)
        if i == 1:
            files = set(glob.glob(f"{path}/report/pickup_date={nights[1][0]}/*.parquet"))
    report = sorted(map(tuple, daily_report.read_daily_report(spark, path).collect()), key=str)
    borough = zones.filter("location_id = 4").first().borough
    d = [n[0] for n in nights]
    assert report == sorted([
        (d[0], borough, 4, 48.0, d[0], d[3], 2), (d[0], "Unknown", 1, 12.0, d[0], d[0], 0),
        (d[1], borough, 1, 12.0, d[1], d[1], 0), (None, borough, 1, 12.0, d[2], d[2], 0)], key=str)
    # Later nights had no new trip for the second day, so its files are the same ones.
    assert files and files == set(glob.glob(f"{path}/report/pickup_date={nights[1][0]}/*.parquet"))
    for night in (nights[2], nights[0]):
        daily_report.refresh_daily_report(feed, zones, path, *night)
    assert bag(daily_report.read_daily_report(spark, path).collect()) == bag(report)
    at_once = fresh_dir(spark, "at_once")
    daily_report.refresh_daily_report(feed, zones, at_once, first, first + timedelta(9))
    assert bag(daily_report.read_daily_report(spark, at_once).collect()) == bag(report)


def test_the_refreshed_report_counts_each_payload_once(spark, sf001):
    report = catalog.nightly_report_refresh(spark, sf001).agg(F.sum("trip_count"), F.max("revisions")).first()
    live = tables.read_table(spark, sf001, "live_messages").dropDuplicates(["payload"])
    assert report[0] == annotate(parse_messages(decode_envelope(live))).filter("NOT is_anomaly").count()
    assert report[1] > 0


def test_unpublished_trips(spark):
    nan = float("nan")
    shape = "vendor_id int, pickup_datetime string, trip_distance float"
    full = lambda rows: spark.createDataFrame(rows, shape).withColumns(
        {f.name: F.lit(None).cast(f.dataType) for f in TRIP_SCHEMA if f.name not in shape})
    lines = [(1, "a", nan)] * 3 + [(1, "A", nan), (2, None, None), (3, "x", 1.0), (4, "y", 0.5)]
    sent = [(1, "a", nan)] + [(3, "x", 1.0)] * 4 + [(4, "y", 0.5), (5, "never a line", 1.0)]
    found = unpublished_trips(full(lines), full(sent))
    assert sorted((r.vendor_id, r.pickup_datetime, r.accepted_lines, r.messages, r.missing) for r in found.collect()) == [
        (1, "A", 1, 0, 1), (1, "a", 3, 1, 2), (2, None, 1, 0, 1)]
    again = found.withColumn("_copy", F.explode(F.sequence(F.lit(1), "missing"))).select(*full(sent).columns)
    assert unpublished_trips(full(lines), full(sent).union(again)).count() == 0
