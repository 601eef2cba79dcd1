"""A history of the zone lookup, so that each trip gets the names valid at its pickup.

Each delivery of the lookup is stored once, in a folder of its own, with the moment from
which it is valid; it is valid until the next later one is. A new delivery, even a
belated one, only adds a folder. Nothing that is already stored changes.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabsight.operators.zones import fits_broadcast
from cabsight.schemas import ZONE_TABLE_SCHEMA

HISTORY_SCHEMA = T.StructType([*ZONE_TABLE_SCHEMA.fields, T.StructField("valid_from", T.TimestampNTZType())])


def add_zone_delivery(zones: DataFrame, path: str, valid_from: datetime | None = None) -> None:
    """Store a delivery below ``path``, valid from a wall-clock moment, or always if None.

    Storing a delivery for the same moment again, as after a run that broke off, replaces it.
    """
    stamp = valid_from.strftime("%Y%m%dT%H%M%S%f") if valid_from else "first"
    (zones.select(*ZONE_TABLE_SCHEMA.names).withColumn("valid_from", F.lit(valid_from).cast("timestamp_ntz"))
     .write.mode("overwrite").parquet(f"{path.rstrip('/')}/delivery-{stamp}"))


def read_zone_history(spark: SparkSession, path: str) -> DataFrame:
    """All deliveries below ``path``: the lookup's columns, ``valid_from`` and ``valid_until``.

    An open start or end is NULL. ``valid_until`` itself no longer belongs to the delivery.
    """
    stored = spark.read.schema(HISTORY_SCHEMA).parquet(f"{path.rstrip('/')}/delivery-*")
    # One row per delivery, however many zones and trips there are.
    order = Window.orderBy(F.asc_nulls_first("valid_from"))
    spans = (stored.select("valid_from").distinct()
             .withColumn("valid_until", F.lead("valid_from").over(order))
             .select(F.col("valid_from").alias("_from"), "valid_until"))
    return stored.join(F.broadcast(spans), F.col("valid_from").eqNullSafe(F.col("_from"))).drop("_from")


def with_zones_at(trips: DataFrame, history: DataFrame, at: str = "pickup_ts") -> DataFrame:
    """Add pu_borough, pu_zone, do_borough and do_zone as the delivery valid at ``at`` has them.

    Each trip stays once. Names are NULL when that delivery lacks the zone, holds NULL
    for it, or when ``at`` is NULL or before the first delivery.
    """
    small = fits_broadcast(history)
    for role in ("pu", "do"):
        side = history.select(F.col("location_id").alias("_id"), F.col("borough").alias(f"{role}_borough"),
                              F.col("zone").alias(f"{role}_zone"), F.col("valid_from").alias("_from"),
                              F.col("valid_until").alias("_until"))
        moment = F.col(at)
        valid = (moment.isNotNull() & (F.col("_from").isNull() | (F.col("_from") <= moment))
                 & (F.col("_until").isNull() | (moment < F.col("_until"))))
        trips = trips.join(F.broadcast(side) if small else side,
                           (F.col(f"{role}_location_id").cast("long") == F.col("_id")) & valid, "left"
                           ).drop("_id", "_from", "_until")
    return trips
