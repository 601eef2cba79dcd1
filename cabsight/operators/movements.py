"""Where cabs are and how many drive: flows per zone and hour, and trips under way."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabsight.functions.times import hour_start


def zone_hour_balance(clean: DataFrame) -> DataFrame:
    """Departures, arrivals and their difference per zone id and wall-clock hour.

    Each trip gives one row per side that has a time; a zone holding much of
    the traffic is summed up in every task before the shuffle.
    """
    def side(zone: str, ts: str, departures: int) -> Column:
        return F.struct(F.col(zone).alias("location_id"), hour_start(F.col(ts)).alias("hour_start"),
                        F.lit(departures).alias("left"), F.lit(1 - departures).alias("came"))

    sides = clean.select(F.inline(F.array(side("pu_location_id", "pickup_ts", 1),
                                          side("do_location_id", "dropoff_ts", 0))))
    return (sides.filter(F.col("hour_start").isNotNull())
            .groupBy("location_id", "hour_start")
            .agg(F.sum("left").alias("departures"), F.sum("came").alias("arrivals"))
            .withColumn("net_arrivals", F.col("arrivals") - F.col("departures")))


def peak_trips_under_way(clean: DataFrame) -> DataFrame:
    """Per wall-clock hour: the most trips under way at one moment, and the minutes driven.

    A trip counts from its pickup up to, but not including, its dropoff. It is
    cut at the full hours, and each cut adds one at its first minute and takes
    one away at its end. These changes are summed per minute first, so the
    running total of an hour reads at most 61 rows, however many trips it has.
    """
    timed = clean.filter(F.col("trip_duration_min") > 0).select("pickup_ts", "dropoff_ts")
    hours = timed.withColumn("hour_start", F.explode(F.sequence(
        hour_start(F.col("pickup_ts")), hour_start(F.col("dropoff_ts")), F.expr("INTERVAL 1 HOUR"))))
    cut = hours.select(
        "hour_start",
        F.greatest(F.lit(0), F.timestamp_diff("MINUTE", F.col("hour_start"), F.col("pickup_ts"))).alias("first"),
        F.least(F.lit(60), F.timestamp_diff("MINUTE", F.col("hour_start"), F.col("dropoff_ts"))).alias("end"),
    ).filter(F.col("end") > F.col("first"))
    changes = (cut.select("hour_start", F.inline(F.array(
                   F.struct(F.col("first").alias("minute"), F.lit(1).alias("change")),
                   F.struct(F.col("end").alias("minute"), F.lit(-1).alias("change")))))
               .groupBy("hour_start", "minute").agg(F.sum("change").alias("change")))
    so_far = Window.partitionBy("hour_start").orderBy("minute")
    return (changes.withColumn("under_way", F.sum("change").over(so_far))
            .groupBy("hour_start")
            .agg(F.max("under_way").alias("peak_trips"),
                 (-F.sum(F.col("minute") * F.col("change"))).cast("long").alias("occupied_minutes")))
