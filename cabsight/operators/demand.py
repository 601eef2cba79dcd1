"""Where demand goes: long-run cab positions, periods of unusual demand, and a forecast."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabsight.functions.times import epoch_seconds
from cabsight.session import shared_root

HOURS_PER_WEEK = 168


def long_run_shares(clean: DataFrame, follow: float = 0.85, accuracy: float = 1e-8) -> DataFrame:
    """The share of cabs that each zone holds in the long run, and its share of pickups.

    At each step a cab takes one of the trips that start in its zone, all equally likely,
    with probability ``follow``, and otherwise moves to any zone; so does every cab in a
    zone without pickups. The shares are passed along the routes, step by step,
    until no share can be off by more than ``accuracy`` of itself.
    """
    shared_root(clean.sparkSession)
    routes = (clean.groupBy(F.col("pu_location_id").alias("start"), F.col("do_location_id").alias("end"))
              .agg(F.count(F.lit(1)).alias("trips"))).checkpoint()
    zones = (routes.select(F.inline(F.array(
                 F.struct(F.col("start").alias("location_id"), F.col("trips").alias("pickups")),
                 F.struct(F.col("end").alias("location_id"), F.lit(0).cast("long").alias("pickups")))))
             .groupBy("location_id").agg(F.sum("pickups").alias("pickups"))).checkpoint()
    count, total = zones.agg(F.count(F.lit(1)), F.coalesce(F.sum("pickups"), F.lit(0))).first()
    shares = zones.select("location_id", "pickups", (F.col("pickups") / F.lit(total)).alias("pickup_share"),
                          F.lit(1.0 / max(count, 1)).alias("share"))
    if not count:
        return shares.select("location_id", "pickup_share", F.col("share").alias("long_run_share"))

    def moving(shares: DataFrame) -> float:
        return shares.filter(F.col("pickups") > 0).agg(F.coalesce(F.sum("share"), F.lit(0.0))).first()[0]

    on_trips = moving(shares)
    while True:
        arriving = (routes.join(shares, F.col("start") == F.col("location_id"))
                    .groupBy("end").agg(F.sum(F.col("share") * F.col("trips") / F.col("pickups")).alias("arriving")))
        # Whoever takes no trip lands anywhere.
        anywhere = (1 - follow * on_trips) / count
        moved = (shares.join(arriving, F.col("location_id") == F.col("end"), "left")
                 .select("location_id", "pickups", "pickup_share", F.col("share").alias("before"),
                         (anywhere + follow * F.coalesce(F.col("arriving"), F.lit(0.0))).alias("share"))).checkpoint()
        change, least, on_trips = moved.agg(
            F.sum(F.abs(F.col("share") - F.col("before"))), F.min("share"),
            F.coalesce(F.sum(F.when(F.col("pickups") > 0, F.col("share"))), F.lit(0.0))).first()
        shares = moved.drop("before")
        # All later steps together change the shares by less than this.
        if change * follow / (1 - follow) <= accuracy * least:
            return shares.select("location_id", "pickup_share", F.col("share").alias("long_run_share"))


def _pickups_per_hour(clean: DataFrame, start: datetime, hours: int) -> DataFrame:
    """Pickups per zone in each of the ``hours`` from ``start`` that has any, numbered from 0."""
    first = F.lit(start).cast("timestamp_ntz")
    hour = F.floor((epoch_seconds(F.col("pickup_ts")) - epoch_seconds(first)) / 3600)
    return (clean.select("pu_location_id", hour.alias("hour")).filter(F.col("hour").between(0, hours - 1))
            .groupBy("pu_location_id", "hour").agg(F.count(F.lit(1)).alias("trips")))


def _every_hour(counts: DataFrame, first: int, hours: int) -> DataFrame:
    """One row per zone of ``counts`` and hour, with 0 for hours without a pickup."""
    zones = counts.select("pu_location_id").distinct()
    grid = zones.withColumn("hour", F.explode(F.sequence(F.lit(first).cast("long"), F.lit(first + hours - 1).cast("long"))))
    return grid.join(counts, ["pu_location_id", "hour"], "left").fillna(0, ["trips"])


def _at_hour(start: datetime, hour: Column) -> Column:
    return F.timestamp_add("HOUR", hour, F.lit(start).cast("timestamp_ntz"))


def demand_shifts(clean: DataFrame, start: datetime, weeks: int = 13) -> DataFrame:
    """For each zone the period in which its pickups rose furthest above normal.

    Normal is the zone's mean over all ``weeks`` for that weekday and hour. A period is one
    or more whole hours; of equal ones the shortest wins, then the earliest. It is
    found where the running sum of the excess stands highest above its lowest
    earlier point. Sums are whole numbers, so ties are exact.
    """
    hours = weeks * HOURS_PER_WEEK
    counts = _every_hour(_pickups_per_hour(clean, start, hours), 0, hours)
    slot = Window.partitionBy("pu_location_id", F.col("hour") % HOURS_PER_WEEK)
    so_far = Window.partitionBy("pu_location_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("pu_location_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    # ``weeks`` times each figure is a whole number. ``high`` sums up to an hour's end.
    sums = (counts.withColumn("usual", F.sum("trips").over(slot))
            .withColumn("all_trips", F.sum("trips").over(so_far)).withColumn("all_usual", F.sum("usual").over(so_far))
            .withColumn("high", F.col("all_trips") * weeks - F.col("all_usual")))
    # Of equal low points the latest gives the shortest period; hour -1 stands for the start.
    start_point = F.struct(F.lit(0).cast("long").alias("high"), F.lit(1).cast("long").alias("minus_hour"),
                           F.lit(0).cast("long").alias("all_trips"), F.lit(0).cast("long").alias("all_usual"))
    point = F.struct("high", (-F.col("hour")).alias("minus_hour"), "all_trips", "all_usual")
    low = F.least(start_point, F.coalesce(F.min(point).over(before), start_point))
    best = (sums.withColumn("low", low)
            .groupBy("pu_location_id").agg(F.max(F.struct(
                (F.col("high") - F.col("low.high")).alias("excess"),
                (-F.col("hour") - F.col("low.minus_hour")).alias("minus_length"),
                (-F.col("hour")).alias("minus_last"),
                (F.col("all_trips") - F.col("low.all_trips")).alias("trips"),
                (F.col("all_usual") - F.col("low.all_usual")).alias("usual"))).alias("best"))
            .select("pu_location_id", "best.*"))
    end = 1 - F.col("minus_last")
    return best.select("pu_location_id", _at_hour(start, end + F.col("minus_length")).alias("shift_start"),
                       _at_hour(start, end).alias("shift_end"), F.col("trips").alias("trip_count"),
                       (F.col("usual") / weeks).alias("normal_trips"), (F.col("excess") / weeks).alias("excess_trips"))


def demand_forecast(clean: DataFrame, start: datetime, weeks: int = 12, recent: int = 4) -> DataFrame:
    """Predicted and actual pickups of each zone for every hour of the week from ``start``.

    A zone's weekly pattern is its mean per weekday and hour over the ``weeks`` before,
    drawn towards the pattern of all zones together, the more so the fewer trips it has. The
    pattern is scaled to the zone's demand over the last ``recent`` weeks, drawn in
    the same way towards the growth of all zones.
    """
    past, week = weeks * HOURS_PER_WEEK, HOURS_PER_WEEK
    begin = F.lit(start).cast("timestamp_ntz")
    timed = clean.filter(F.col("pickup_ts").isNotNull())
    known = timed.filter(F.col("pickup_ts") < begin).select("pu_location_id").distinct()
    hour = F.floor((epoch_seconds(F.col("pickup_ts")) - epoch_seconds(begin)) / 3600)
    counts = (timed.select("pu_location_id", hour.alias("hour")).filter(F.col("hour").between(-past, week - 1))
              .groupBy("pu_location_id", "hour").agg(F.count(F.lit(1)).alias("trips")))
    learnt = counts.filter(F.col("hour") < 0).withColumn("slot", F.pmod("hour", F.lit(week)))

    late = F.when(F.col("hour") >= -recent * week, F.col("trips")).otherwise(0)
    per_slot = learnt.groupBy("pu_location_id", "slot").agg(F.sum("trips").alias("in_slot"))
    per_zone = learnt.groupBy("pu_location_id").agg(F.sum("trips").alias("in_zone"), F.sum(late).alias("in_recent"))
    slots = F.sequence(F.lit(0).cast("long"), F.lit(week - 1).cast("long"))
    # All zones together: 168 rows, whatever the number of trips.
    together = Window.partitionBy()
    everywhere = (clean.sparkSession.range(1).select(F.explode(slots).alias("slot"))
                  .join(learnt.groupBy("slot").agg(F.sum("trips").alias("all_in_slot"), F.sum(late).alias("recent")),
                        "slot", "left").fillna(0)
                  .withColumn("all", F.sum("all_in_slot").over(together))
                  .withColumn("all_recent", F.sum("recent").over(together)).drop("recent"))

    grid = known.withColumn("slot", F.explode(slots))
    actual = counts.filter(F.col("hour") >= 0).select(
        "pu_location_id", F.col("hour").alias("slot"), F.col("trips").alias("actual_trips"))
    joined = (grid.join(per_slot, ["pu_location_id", "slot"], "left").join(per_zone, "pu_location_id", "left")
              .join(F.broadcast(everywhere), "slot").join(actual, ["pu_location_id", "slot"], "left").fillna(0))
    common = F.when(F.col("all") > 0, F.col("all_in_slot") / F.col("all")).otherwise(1 / week)
    # A pattern of 168 figures is believed by half once each has about two trips.
    share = (F.col("in_slot") + 2 * week * common) / (F.col("in_zone") + 2 * week)
    growth = F.when(F.col("all") > 0, F.col("all_recent") / F.col("all")).otherwise(recent / weeks)
    level = (F.col("in_recent") + 20 * growth) / (F.col("in_zone") + 20) * F.col("in_zone") / recent
    return joined.select("pu_location_id", _at_hour(start, F.col("slot")).alias("hour_start"),
                         (share * level).alias("predicted_trips"), F.col("actual_trips").cast("long").alias("actual_trips"))
