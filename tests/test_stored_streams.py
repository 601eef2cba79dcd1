"""Streams over tables stored as folders, wrong pickup dates, and strict payloads."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from cabsight.functions.money import cents_or_zero
from cabsight.functions.times import parse_trip_time
from cabsight.operators.messages import message_fates
from cabsight.sources import tables


@pytest.fixture
def stored(spark, sf0001, tmp_path):
    """The same tables twice: messages as one file, and as a folder of part files."""
    read = lambda name: spark.read.parquet(tables.table_path(sf0001, name))
    read("trip_messages").repartition(4).write.parquet(str(tmp_path / "trip_messages.parquet"))
    read("zone_lookup").write.parquet(str(tmp_path / "zone_lookup.parquet"))
    return str(tmp_path)


def _trip(pickup, **fields):
    """A made-up trip message that breaks no rule."""
    trip = {"vendor_id": 1, "pickup_datetime": pickup, "dropoff_datetime": pickup.replace(":00", ":20"),
            "passenger_count": 1, "trip_distance": 2.0, "pu_location_id": 1, "do_location_id": 2, "rate_code_id": 1,
            "store_and_fwd_flag": "N", "payment_type": 1, "fare_amount": 9.0, "extra": 0.0, "mta_tax": 0.5,
            "tip_amount": 1.0, "tolls_amount": 0.0, "improvement_surcharge": 0.3, "total_amount": 10.8,
            "congestion_surcharge": 0.0}
    return json.dumps(trip | fields)


def _messages(spark, payloads):
    rows = [(0, i, bytearray(p.encode()), dt.datetime(2020, 3, 1)) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, tables.TABLE_SCHEMAS["trip_messages"])


def test_only_one_whole_json_object_is_a_trip(spark):
    good = _trip("1/15/2020 9:00")
    bad = [good + good, good + " oops}", "{bad json}", good.replace('"', "'"), f"{good},{good}"]
    fates = {r[0]: r[1] for r in message_fates(_messages(spark, [good, *bad])).collect()}
    assert fates["complete"] == 1 and fates["unparseable"] == len(bad)


def test_times_and_large_amounts(spark):
    row = spark.range(1).select(parse_trip_time(F.lit("1/15/2020 9:05\n")).alias("time"),
                                cents_or_zero(F.lit(1e17).cast("float")).cast("double").alias("amount")).first()
    assert row.time is None and row.amount == pytest.approx(1e17, rel=1e-6)
