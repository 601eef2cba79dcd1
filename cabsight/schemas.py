"""Schemas of the trip record, the message envelope and the derived datasets."""

from __future__ import annotations

from pyspark.sql import types as T

# The 18 trip fields as the ingest job publishes them, in message order.
TRIP_FIELDS: list[tuple[str, T.DataType]] = [
    ("vendor_id", T.IntegerType()),
    ("pickup_datetime", T.StringType()),
    ("dropoff_datetime", T.StringType()),
    ("passenger_count", T.IntegerType()),
    ("trip_distance", T.FloatType()),
    ("rate_code_id", T.IntegerType()),
    ("store_and_fwd_flag", T.StringType()),
    ("pu_location_id", T.IntegerType()),
    ("do_location_id", T.IntegerType()),
    ("payment_type", T.IntegerType()),
    ("fare_amount", T.FloatType()),
    ("extra", T.FloatType()),
    ("mta_tax", T.FloatType()),
    ("tip_amount", T.FloatType()),
    ("tolls_amount", T.FloatType()),
    ("improvement_surcharge", T.FloatType()),
    ("total_amount", T.FloatType()),
    ("congestion_surcharge", T.FloatType()),
]
TRIP_COLUMNS = [name for name, _ in TRIP_FIELDS]
TRIP_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in TRIP_FIELDS])
FLOAT_FIELDS = [n for n, t in TRIP_FIELDS if isinstance(t, T.FloatType)]
INT_FIELDS = [n for n, t in TRIP_FIELDS if isinstance(t, T.IntegerType)]
STRING_FIELDS = [n for n, t in TRIP_FIELDS if isinstance(t, T.StringType)]

# Source column names of a delivered trip file, in their usual order, and the
# message field each becomes.
SOURCE_TO_FIELD: list[tuple[str, str]] = [
    ("VendorID", "vendor_id"),
    ("tpep_pickup_datetime", "pickup_datetime"),
    ("tpep_dropoff_datetime", "dropoff_datetime"),
    ("passenger_count", "passenger_count"),
    ("trip_distance", "trip_distance"),
    ("RatecodeID", "rate_code_id"),
    ("store_and_fwd_flag", "store_and_fwd_flag"),
    ("PULocationID", "pu_location_id"),
    ("DOLocationID", "do_location_id"),
    ("payment_type", "payment_type"),
    ("fare_amount", "fare_amount"),
    ("extra", "extra"),
    ("mta_tax", "mta_tax"),
    ("tip_amount", "tip_amount"),
    ("tolls_amount", "tolls_amount"),
    ("improvement_surcharge", "improvement_surcharge"),
    ("total_amount", "total_amount"),
    ("congestion_surcharge", "congestion_surcharge"),
]
SOURCE_COLUMNS = [s for s, _ in SOURCE_TO_FIELD]

# Fields a trip must carry, not null and not NaN, to enter the quality stage.
REQUIRED_FIELDS = [
    "vendor_id", "pickup_datetime", "dropoff_datetime", "passenger_count",
    "trip_distance", "pu_location_id", "do_location_id", "fare_amount",
    "total_amount",
]

# Coordinates that identify a message on the topic.
POSITION_COLUMNS = ["topic_partition", "message_offset"]

# The captured topic as a table: one row per message.
MESSAGE_TABLE_SCHEMA = T.StructType([
    T.StructField("topic_partition", T.IntegerType(), True),
    T.StructField("message_offset", T.LongType(), True),
    T.StructField("payload", T.BinaryType(), True),
    T.StructField("broker_ts", T.TimestampNTZType(), True),
])

TRIP_LINES_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType(), True),
    T.StructField("line_number", T.LongType(), True),
    T.StructField("line", T.StringType(), True),
])

ARCHIVE_SCHEMA = T.StructType(
    list(TRIP_SCHEMA.fields) + [T.StructField("kafka_timestamp", T.TimestampNTZType(), True)]
)

ZONE_TABLE_SCHEMA = T.StructType([
    T.StructField("location_id", T.LongType(), True),
    T.StructField("borough", T.StringType(), True),
    T.StructField("zone", T.StringType(), True),
    T.StructField("service_zone", T.StringType(), True),
])

# Columns the quality stage adds to a complete trip.
DERIVED_COLUMNS = ["pickup_ts", "dropoff_ts", "trip_duration_min", "tip_pct"]
CLEAN_COLUMNS = TRIP_COLUMNS + ["kafka_timestamp"] + DERIVED_COLUMNS
ANOMALY_COLUMNS = CLEAN_COLUMNS + ["is_anomaly"]
ZONE_COLUMNS = ["pu_borough", "pu_zone", "do_borough", "do_zone"]
JOINED_COLUMNS = CLEAN_COLUMNS + ZONE_COLUMNS

# The stored datasets of the streaming job.
_CLEAN_FIELDS = [
    *ARCHIVE_SCHEMA.fields,
    T.StructField("pickup_ts", T.TimestampNTZType()),
    T.StructField("dropoff_ts", T.TimestampNTZType()),
    T.StructField("trip_duration_min", T.DoubleType()),
    T.StructField("tip_pct", T.DoubleType()),
]
DATASET_SCHEMAS = {
    "clean": T.StructType(_CLEAN_FIELDS),
    "joined": T.StructType([*_CLEAN_FIELDS, *[T.StructField(c, T.StringType()) for c in ZONE_COLUMNS]]),
    "anomalies": T.StructType([*_CLEAN_FIELDS, T.StructField("is_anomaly", T.BooleanType())]),
}

# Report schemas, explicit so an empty input still yields a typed report.
TRIPS_PER_BOROUGH_SCHEMA = T.StructType([
    T.StructField("borough", T.StringType()),
    T.StructField("trip_count", T.LongType()),
])
REVENUE_SCHEMA = T.StructType([
    T.StructField("borough", T.StringType()),
    T.StructField("total_revenue", T.DoubleType()),
    T.StructField("total_fares", T.DoubleType()),
    T.StructField("total_tips", T.DoubleType()),
    T.StructField("trip_count", T.LongType()),
    T.StructField("avg_revenue_per_trip", T.DoubleType()),
])
ANOMALY_COUNTS_SCHEMA = T.StructType([
    T.StructField("borough", T.StringType()),
    T.StructField("anomaly_type", T.StringType()),
    T.StructField("count", T.LongType()),
])
