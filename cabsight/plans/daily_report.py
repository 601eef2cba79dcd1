"""A stored daily borough report that each night's new messages bring up to date.

Below the report's folder lie

* ``trips``: a digest of each trip's payload, to know republished ones again,
* ``changes``: what each night added per pickup date and borough, a few rows a night,
* ``report``: the report itself, one partition per pickup date.

A refresh writes its own folders of the first two and then rewrites only the report's
partitions of the pickup dates that it touched, summed from ``changes``. Each step
replaces what an earlier attempt left, so a refresh can be repeated at any time.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabsight.functions.money import CENTS_TYPE, as_money, cents_or_zero
from cabsight.operators.messages import decode_envelope, message_digest, parse_messages
from cabsight.plans.trips import trip_sets
from cabsight.schemas import POSITION_COLUMNS
from cabsight.sources.tables import is_folder

_TRIPS = "digest binary, pickup_date date, borough string, run date, revenue decimal(28,2), since date"
_CHANGES = "pickup_date date, borough string, run date, trips long, revenue decimal(38,2), since date"
REPORT_SCHEMA = ("borough string, trip_count long, total_revenue double, first_run date, last_run date, "
                 "revisions long, pickup_date date")


def _new_trips(messages: DataFrame, zones: DataFrame) -> DataFrame:
    """Each distinct payload's joined trip once, with the day on which it first arrived."""
    first = (messages.filter(F.col("payload").isNotNull()).withColumn("digest", message_digest(F.col("payload")))
             .groupBy("digest").agg(F.min(F.struct("broker_ts", *POSITION_COLUMNS, "payload")).alias("m"))
             .select("digest", "m.*"))
    parsed = parse_messages(decode_envelope(first, keep=["digest"]), keep=["digest"])
    return trip_sets(parsed, zones, keep=["digest"]).keyed().select(
        "digest", F.to_date("pickup_ts").alias("pickup_date"), F.col("pu_key").alias("borough"),
        F.to_date("kafka_timestamp").alias("run"), cents_or_zero(F.col("total_amount")).alias("revenue"))


def refresh_daily_report(messages: DataFrame, zones: DataFrame, path: str, since: date, until: date) -> None:
    """Take in the messages that arrived from ``since`` up to, but not including, ``until``.

    Usually that is one day. After an outage several days can be taken in at once: the report
    is the same as after one refresh per day. Refresh in date order, and repeat a refresh
    with the same dates.
    """
    spark, path = messages.sparkSession, path.rstrip("/")
    own = f"since={since.isoformat()}"
    arrival = F.to_date("broker_ts")
    trips = _new_trips(messages.filter((arrival >= F.lit(since)) & (arrival < F.lit(until))), zones)
    if is_folder(spark, f"{path}/trips"):
        # Copies of a message state the same pickup, so only trips of the same dates can match.
        earlier = spark.read.schema(_TRIPS).parquet(f"{path}/trips").filter(F.col("since") < F.lit(since))
        trips = trips.alias("new").join(
            earlier.select("digest", "pickup_date").alias("old"),
            (F.col("new.digest") == F.col("old.digest"))
            & F.col("new.pickup_date").eqNullSafe(F.col("old.pickup_date")), "left_anti")
    trips.write.mode("overwrite").parquet(f"{path}/trips/{own}")
    added = (spark.read.schema(_TRIPS).parquet(f"{path}/trips/{own}").groupBy("pickup_date", "borough", "run")
             .agg(F.count(F.lit(1)).alias("trips"), F.sum("revenue").alias("revenue")))
    added.coalesce(1).write.mode("overwrite").parquet(f"{path}/changes/{own}")

    changes = spark.read.schema(_CHANGES).parquet(f"{path}/changes")
    touched = changes.filter(F.col("since") == F.lit(since)).select(F.col("pickup_date").alias("_date")).distinct()
    report = (changes.join(touched, F.col("pickup_date").eqNullSafe(F.col("_date")), "left_semi")
              .groupBy("pickup_date", "borough")
              .agg(F.sum("trips").alias("trip_count"), as_money(F.sum("revenue").cast(CENTS_TYPE)).alias("total_revenue"),
                   F.min("run").alias("first_run"), F.max("run").alias("last_run"),
                   (F.count_distinct("run") - 1).alias("revisions")))
    (report.repartition("pickup_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("pickup_date").parquet(f"{path}/report"))


def read_daily_report(spark: SparkSession, path: str) -> DataFrame:
    """The stored report: one row per pickup date and borough."""
    return spark.read.schema(REPORT_SCHEMA).parquet(f"{path.rstrip('/')}/report").select(
        "pickup_date", "borough", "trip_count", "total_revenue", "first_run", "last_run", "revisions")
