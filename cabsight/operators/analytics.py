"""Further trip analytics over the quality stage's frames.

Inputs carry borough keys as ``pu_key`` / ``do_key`` (see ``TripSets.keyed``).
Everything is a hash aggregation with map-side combine; statistics that need a
second look at the rows (outlier counts) join a per-borough summary whose
size is bounded by the number of boroughs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabsight.functions.keys import UNKNOWN_BOROUGH
from cabsight.functions.money import CENTS_TYPE, as_money, cents_or_zero, exact_sum, mean_half_up
from cabsight.functions.times import iso_weekday
from cabsight.operators.quality import DEFAULT_RULES, Rule, label_anomalies
from cabsight.operators.skew import join_summary


def _count() -> Column:
    return F.count(F.lit(1))


def borough_flow_matrix(keyed: DataFrame) -> DataFrame:
    """Trips, exact revenue and mean distance per (pickup borough, dropoff borough)."""
    return (keyed.groupBy(F.col("pu_key").alias("pu_borough"), F.col("do_key").alias("do_borough"))
            .agg(_count().alias("trip_count"),
                 as_money(exact_sum(F.col("total_amount"))).alias("total_revenue"),
                 F.avg(F.col("trip_distance").cast("double")).alias("avg_distance")))


def trips_per_zone(clean: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips per pickup zone id with its name and borough key.

    Counts are taken per id first; the zone names are joined to that small
    aggregate, never to the trips.
    """
    counts = clean.groupBy("pu_location_id").agg(_count().alias("trip_count"))
    z = zones.select(F.col("location_id"), F.col("zone"), F.col("borough").alias("_borough"))
    return (counts.join(z, counts.pu_location_id.cast("long") == z.location_id, "left")
            .select("pu_location_id", "zone",
                    F.coalesce(F.nullif(F.col("_borough"), F.lit("")), F.lit(UNKNOWN_BOROUGH)).alias("borough"),
                    "trip_count"))


def revenue_per_zone(clean: DataFrame) -> DataFrame:
    """Trips, exact revenue and tips and mean revenue per pickup zone id."""
    return (clean.groupBy("pu_location_id")
            .agg(_count().alias("trip_count"),
                 exact_sum(F.col("total_amount")).alias("_revenue"),
                 exact_sum(F.col("tip_amount")).alias("_tips"))
            .select("pu_location_id", "trip_count",
                    as_money(F.col("_revenue")).alias("total_revenue"),
                    as_money(F.col("_tips")).alias("total_tips"),
                    mean_half_up(F.col("_revenue"), F.col("trip_count")).alias("avg_revenue_per_trip")))


def service_zone_revenue(clean: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and exact revenue per service zone class of the pickup zone.

    Aggregates per pickup id first, then maps ids to classes: the join and
    the final aggregation see one row per id, not one per trip.
    """
    per_id = (clean.groupBy("pu_location_id")
              .agg(_count().alias("n"), exact_sum(F.col("total_amount")).alias("rev")))
    z = zones.select("location_id", "service_zone")
    return (per_id.join(z, per_id.pu_location_id.cast("long") == z.location_id, "left")
            .groupBy(F.coalesce(F.col("service_zone"), F.lit(UNKNOWN_BOROUGH)).alias("service_zone"))
            .agg(F.sum("n").alias("trip_count"), as_money(F.sum("rev")).alias("total_revenue")))


def hourly_trip_profile(keyed: DataFrame) -> DataFrame:
    """Trips and mean known duration per pickup borough and hour of day."""
    return (keyed.filter(F.col("pickup_ts").isNotNull())
            .groupBy(F.col("pu_key").alias("borough"), F.hour("pickup_ts").alias("pickup_hour"))
            .agg(_count().alias("trip_count"), F.avg("trip_duration_min").alias("avg_duration_min")))


def daily_trips_and_revenue(clean: DataFrame) -> DataFrame:
    """Trips, exact revenue and tips per pickup date (NULL date for unparsed times)."""
    return (clean.groupBy(F.to_date("pickup_ts").alias("pickup_date"))
            .agg(_count().alias("trip_count"),
                 as_money(exact_sum(F.col("total_amount"))).alias("total_revenue"),
                 as_money(exact_sum(F.col("tip_amount"))).alias("total_tips")))


def monthly_borough_summary(keyed: DataFrame) -> DataFrame:
    """Per pickup month (``yyyy-MM``) and borough: trips, revenue, mean distance and duration."""
    return (keyed.groupBy(F.date_format("pickup_ts", "yyyy-MM").alias("pickup_month"),
                          F.col("pu_key").alias("borough"))
            .agg(_count().alias("trip_count"),
                 as_money(exact_sum(F.col("total_amount"))).alias("total_revenue"),
                 F.avg(F.col("trip_distance").cast("double")).alias("avg_distance"),
                 F.avg("trip_duration_min").alias("avg_duration_min")))


def tip_rate_by_payment_type(clean: DataFrame) -> DataFrame:
    """Per payment type: trips, exact tip total and mean tip percentage (NaN and NULL skipped)."""
    pct = F.nanvl(F.col("tip_pct"), F.lit(None).cast("double"))
    return (clean.groupBy("payment_type")
            .agg(_count().alias("trip_count"),
                 as_money(exact_sum(F.col("tip_amount"))).alias("total_tips"),
                 F.avg(pct).alias("avg_tip_pct")))


def duration_stats_by_borough(keyed: DataFrame) -> DataFrame:
    """Trips, trips with a duration and min / max / mean duration per pickup borough."""
    d = F.col("trip_duration_min")
    return (keyed.groupBy(F.col("pu_key").alias("borough"))
            .agg(_count().alias("trip_count"), F.count(d).alias("trips_with_duration"),
                 F.min(d).alias("min_duration_min"), F.max(d).alias("max_duration_min"),
                 F.avg(d).alias("avg_duration_min")))


MONEY_PARTS = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
               "improvement_surcharge", "congestion_surcharge"]


def total_amount_mismatches(keyed_complete: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Complete trips per pickup borough, and those whose total is off its parts by more than a cent."""
    parts = sum((cents_or_zero(F.col(c)) for c in MONEY_PARTS[1:]), cents_or_zero(F.col(MONEY_PARTS[0])))
    off = F.abs(cents_or_zero(F.col("total_amount")) - parts) > F.lit(tolerance)
    return (keyed_complete.groupBy(F.col("pu_key").alias("borough"))
            .agg(_count().alias("complete_trips"), F.count_if(off).alias("mismatched_trips")))


def daily_anomaly_counts(anomalies: DataFrame, rules: list[Rule] = DEFAULT_RULES) -> DataFrame:
    """Anomalous trips per pickup date and label; a trip counts once per label."""
    return (label_anomalies(anomalies, rules)
            .groupBy(F.to_date("pickup_ts").alias("pickup_date"), "anomaly_type")
            .agg(_count().alias("count")))


def weekday_hour_trip_counts(clean: DataFrame) -> DataFrame:
    """Trips per ISO day of week (1 = Monday) and hour of pickup."""
    return (clean.filter(F.col("pickup_ts").isNotNull())
            .groupBy(iso_weekday(F.col("pickup_ts")).alias("pickup_weekday"),
                     F.hour("pickup_ts").alias("pickup_hour"))
            .agg(_count().alias("trip_count")))


def payment_mix_by_borough(keyed: DataFrame) -> DataFrame:
    """Share of each payment type among a pickup borough's trips."""
    counts = (keyed.groupBy(F.col("pu_key").alias("borough"), "payment_type")
              .agg(_count().alias("trip_count")))
    # The window runs over the aggregate: one row per (borough, payment type).
    total = F.sum("trip_count").over(Window.partitionBy("borough"))
    return counts.withColumn("share", F.col("trip_count") / total)


def average_speed_by_borough(keyed: DataFrame) -> DataFrame:
    """Mean speed (total miles / total hours) per pickup borough over trips with a duration."""
    timed = keyed.filter(F.col("trip_duration_min").isNotNull())
    return (timed.groupBy(F.col("pu_key").alias("borough"))
            .agg(_count().alias("trips_with_duration"),
                 F.sum(F.col("trip_distance").cast("double")).alias("total_distance"),
                 (F.sum("trip_duration_min") / 60.0).alias("total_hours"))
            .withColumn("avg_speed_mph", F.try_divide(F.col("total_distance"), F.col("total_hours"))))


def surcharge_totals_by_borough(keyed: DataFrame) -> DataFrame:
    """Exact totals of each surcharge and tax per pickup borough."""
    parts = [("extra", "total_extra"), ("mta_tax", "total_mta_tax"), ("tolls_amount", "total_tolls"),
             ("improvement_surcharge", "total_improvement_surcharge"),
             ("congestion_surcharge", "total_congestion_surcharge")]
    return (keyed.groupBy(F.col("pu_key").alias("borough"))
            .agg(_count().alias("trip_count"),
                 *[as_money(exact_sum(F.col(c))).alias(name) for c, name in parts]))


def anomaly_rate(flagged: DataFrame, key: Column) -> DataFrame:
    """Complete trips, anomalous trips and their ratio per key."""
    return (flagged.groupBy(key)
            .agg(_count().alias("complete_trips"), F.count_if(F.col("is_anomaly")).alias("anomalous_trips"))
            .withColumn("anomaly_rate", F.col("anomalous_trips") / F.col("complete_trips")))


def vendor_daily_summary(flagged: DataFrame) -> DataFrame:
    """Per vendor and pickup date: complete trips, anomalous trips, exact revenue of clean trips."""
    clean_total = F.when(~F.col("is_anomaly"), cents_or_zero(F.col("total_amount")))
    return (flagged.groupBy("vendor_id", F.to_date("pickup_ts").alias("pickup_date"))
            .agg(_count().alias("complete_trips"),
                 F.count_if(F.col("is_anomaly")).alias("anomalous_trips"),
                 as_money(F.coalesce(F.sum(clean_total), F.lit(0).cast(CENTS_TYPE))).alias("clean_revenue")))


def top_zone_pairs(clean: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` busiest (pickup id, dropoff id) pairs, ranked 1..k without gaps.

    Ties go to the smaller pickup id, then the smaller dropoff id. The top-k is
    taken per task and merged, so only k rows per task reach the final step.
    """
    counts = clean.groupBy("pu_location_id", "do_location_id").agg(_count().alias("trip_count"))
    order = [F.desc("trip_count"), F.asc("pu_location_id"), F.asc("do_location_id")]
    top = counts.orderBy(*order).limit(k)
    # Ranking k rows: a single-partition window is fine here.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("pair_rank"),
                      "pu_location_id", "do_location_id", "trip_count")


def unmatched_location_ids(complete: DataFrame, zones: DataFrame) -> DataFrame:
    """Zone ids of complete trips that the lookup lacks, with trip counts per role.

    Counts are taken per (role, id) first; the anti-join then compares small sets.
    """
    roles = complete.select(F.explode(F.array(
        F.struct(F.lit("pickup").alias("role"), F.col("pu_location_id").alias("location_id")),
        F.struct(F.lit("dropoff").alias("role"), F.col("do_location_id").alias("location_id")),
    )).alias("r")).select("r.*")
    counts = roles.groupBy("role", "location_id").agg(_count().alias("trip_count"))
    known = zones.select(F.col("location_id").alias("_known"))
    return (counts.join(known, counts.location_id.cast("long") == known._known, "left_anti")
            .select("role", "location_id", "trip_count"))


def timestamp_parse_failures(complete_with_times: DataFrame) -> DataFrame:
    """Complete trips whose pickup / dropoff text gives no time; both rows always present."""
    counts = complete_with_times.agg(
        F.count_if(F.col("pickup_ts").isNull()).alias("p"),
        F.count_if(F.col("dropoff_ts").isNull()).alias("d"))
    return counts.selectExpr("stack(2, 'pickup_datetime', p, 'dropoff_datetime', d) as (field, failed_trips)")


def percentiles_by_borough(keyed: DataFrame, value: str, quantiles: list[float], names: list[str],
                           count_name: str, accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles per pickup borough from mergeable quantile sketches.

    ``accuracy`` bounds the rank error at 1/accuracy of the group size.
    """
    v = F.col(value).cast("double")
    agg = (keyed.filter(v.isNotNull())
           .groupBy(F.col("pu_key").alias("borough"))
           .agg(_count().alias(count_name), F.percentile_approx(v, quantiles, accuracy).alias("_q")))
    return agg.select("borough", count_name, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def distinct_routes_estimate(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact joined-trip count and a HyperLogLog estimate of distinct (pickup, dropoff) id pairs."""
    route = F.struct("pu_location_id", "do_location_id")
    return clean.agg(_count().alias("joined_trips"),
                     F.approx_count_distinct(route, rsd).cast("double").alias("distinct_routes"))


def fare_distance_regression(keyed: DataFrame) -> DataFrame:
    """Least-squares line fare = intercept + slope * distance per pickup borough.

    Built from mergeable central moments (covariance, variance, correlation),
    which stay stable over billions of rows. NULL when the fit is undefined.
    """
    x = F.col("trip_distance").cast("double")
    y = F.col("fare_amount").cast("double")
    m = (keyed.groupBy(F.col("pu_key").alias("borough"))
         .agg(_count().alias("trip_count"), F.var_pop(x).alias("vx"), F.var_pop(y).alias("vy"),
              F.covar_pop(x, y).alias("cxy"), F.avg(x).alias("mx"), F.avg(y).alias("my")))
    fit = (F.col("trip_count") >= 2) & (F.col("vx") > 0)
    slope = F.when(fit, F.col("cxy") / F.col("vx"))
    return m.select(
        "borough", "trip_count",
        F.when(fit, F.col("my") - slope * F.col("mx")).alias("intercept"),
        slope.alias("slope"),
        F.when(fit & (F.col("vy") > 0),
               F.col("cxy") * F.col("cxy") / (F.col("vx") * F.col("vy"))).alias("r2"))


def fare_outlier_scores(keyed: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Mean and population spread of fare per mile per borough, and trips beyond ``sigmas``.

    A second pass compares each trip with its borough's summary; a borough
    holding most trips is spread over many tasks.
    """
    rate = (keyed.select(F.col("pu_key").alias("borough"),
                         F.try_divide(F.col("fare_amount").cast("double"), F.col("trip_distance").cast("double"))
                         .alias("fpm")))
    stats = rate.groupBy("borough").agg(_count().alias("trip_count"), F.avg("fpm").alias("mean_fare_per_mile"),
                                        F.stddev_pop("fpm").alias("stddev_fare_per_mile"))
    far = (F.abs(F.col("fpm") - F.col("mean_fare_per_mile")) > F.lit(sigmas) * F.col("stddev_fare_per_mile"))
    # The statistics ride along as grouping columns, so no second join (and no
    # third scan) is needed to put them next to the count.
    return (join_summary(rate, stats, ["borough"], ["fpm"])
            .groupBy("borough", "trip_count", "mean_fare_per_mile", "stddev_fare_per_mile")
            .agg(F.count_if(far).alias("outlier_count")))


def dataset_row_counts(rows: DataFrame) -> DataFrame:
    """Rows of the input and of the complete, clean, joined and anomalies sets, in one pass.

    ``rows`` holds every input row with ``complete``, ``is_anomaly`` and
    ``join_rows``: how many rows the zone join makes of the trip (1 per trip
    while zone ids are unique), so the joined count is measured, not assumed.
    """
    c = F.col("complete")
    a = F.coalesce(F.col("is_anomaly"), F.lit(False))
    counts = rows.agg(
        _count().alias("input"), F.count_if(c).alias("complete"),
        F.count_if(c & ~a).alias("clean"),
        F.coalesce(F.sum(F.when(c & ~a, F.col("join_rows"))), F.lit(0)).cast("long").alias("joined"),
        F.count_if(c & a).alias("anomalies"))
    return counts.selectExpr(
        "stack(5, 'input', input, 'complete', complete, 'clean', clean, 'joined', joined,"
        " 'anomalies', anomalies) as (dataset, row_count)")
