"""How late trips reach the topic, and how that moves the figures of past days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabsight.functions.money import as_money, exact_sum


def revenue_restatements(clean: DataFrame) -> DataFrame:
    """Trips and revenue that each arrival date adds to a pickup date, and the totals known by then.

    Trips without a pickup time form a pickup date of their own (NULL). The
    running totals read one row per pair of dates, not the trips.
    """
    daily = (clean.groupBy(F.to_date("pickup_ts").alias("pickup_date"),
                           F.to_date("kafka_timestamp").alias("arrival_date"))
             .agg(F.count(F.lit(1)).alias("new_trips"), exact_sum(F.col("total_amount")).alias("_revenue")))
    so_far = (Window.partitionBy("pickup_date").orderBy("arrival_date")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.select("pickup_date", "arrival_date", "new_trips", as_money(F.col("_revenue")).alias("new_revenue"),
                        F.sum("new_trips").over(so_far).alias("known_trips"),
                        as_money(F.sum("_revenue").over(so_far)).alias("known_revenue"))


def late_arrivals_by_day(clean: DataFrame, late_after_hours: int = 24) -> DataFrame:
    """Per pickup date: trips, those that arrived later than the limit, and the longest delay in minutes.

    A delay is negative when the broker stamped the trip before its pickup.
    """
    delay = F.timestamp_diff("MICROSECOND", F.col("pickup_ts"), F.col("kafka_timestamp").cast("timestamp_ntz"))
    return (clean.filter(F.col("pickup_ts").isNotNull())
            .select(F.to_date("pickup_ts").alias("pickup_date"), delay.alias("delay"))
            .groupBy("pickup_date")
            .agg(F.count(F.lit(1)).alias("trip_count"),
                 F.count_if(F.col("delay") > late_after_hours * 3_600_000_000).alias("late_trips"),
                 (F.max("delay") / F.lit(60_000_000.0)).alias("max_delay_min")))
