"""Routes, the pairs of pickup and dropoff zone: trips that could share a cab, and stored daily summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabsight.functions.times import epoch_seconds, hour_start
from cabsight.schemas import TRIP_COLUMNS

ROUTE = ["pu_location_id", "do_location_id"]

# Nominal entries of a route sketch, as a power of two: a standard error of 0.8 %.
SKETCH_SIZE = 14
SUMMARY_SCHEMA = T.StructType([T.StructField("pickup_date", T.DateType()), T.StructField("routes", T.BinaryType())])


def shareable_trips(clean: DataFrame, within_minutes: int = 5, span_hours: int = 6) -> DataFrame:
    """Per pickup zone and hour, the trips and those that another trip could have shared.

    Another trip must take the same route and start at most ``within_minutes`` earlier
    or later. Rows equal in all 18 trip fields are one trip. Trips without a pickup
    time are left out.

    Trips of one route and moment are counted first. The counts are dealt into spans of
    time, and those near a border to both sides of it, so that a busy route spreads
    over many tasks and no pair of trips is ever written.
    """
    within, span = within_minutes * 60, span_hours * 3600
    trips = clean.filter(F.col("pickup_ts").isNotNull()).select(*TRIP_COLUMNS, "pickup_ts").distinct()
    moments = (trips.groupBy(*ROUTE, "pickup_ts").agg(F.count(F.lit(1)).alias("trips"))
               .withColumn("second", epoch_seconds(F.col("pickup_ts"))))

    def span_of(second: Column) -> Column:
        return F.floor(second / span)

    dealt = moments.withColumn("span", F.explode(F.sequence(span_of(F.col("second") - within),
                                                            span_of(F.col("second") + within))))
    near = Window.partitionBy(*ROUTE, "span").orderBy("second").rangeBetween(-within, within)
    return (dealt.withColumn("near", F.sum("trips").over(near))
            .filter(F.col("span") == span_of(F.col("second")))
            .groupBy("pu_location_id", hour_start(F.col("pickup_ts")).alias("hour_start"))
            .agg(F.sum("trips").alias("trip_count"),
                 F.sum(F.when(F.col("near") > 1, F.col("trips")).otherwise(0)).alias("shareable_trips")))


def add_route_summaries(clean: DataFrame, path: str, batch: str) -> None:
    """Store a small summary of the routes of each pickup date in ``clean`` below ``path``.

    ``batch`` names the delivery of trips. Later deliveries add summaries of the dates they
    touch, also of dates stored before; storing a batch again replaces its own.
    """
    key = F.col(ROUTE[0]).cast("long") * F.lit(1 << 32) + F.col(ROUTE[1]).cast("long")
    (clean.filter(F.col("pickup_ts").isNotNull()).groupBy(F.to_date("pickup_ts").alias("pickup_date"))
     .agg(F.theta_sketch_agg(key, SKETCH_SIZE).alias("routes"))
     .write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch-{batch}"))


def read_route_summaries(spark: SparkSession, path: str) -> DataFrame:
    """The stored summaries: ``pickup_date`` and ``routes``, one or more rows per date."""
    return spark.read.schema(SUMMARY_SCHEMA).parquet(f"{path.rstrip('/')}/batch-*")


def routes_per_period(summaries: DataFrame, period: Column) -> DataFrame:
    """The summaries of all dates of each ``period``, merged into one."""
    return summaries.groupBy(period.alias("period")).agg(F.theta_union_agg("routes", SKETCH_SIZE).alias("routes"))


def route_overlap(periods: DataFrame) -> DataFrame:
    """How many routes each two periods have, in all and in common, estimated from their summaries.

    ``periods`` comes from :func:`routes_per_period`; it has one small row per period.
    """
    def count(sketch: Column) -> Column:
        return F.theta_sketch_estimate(sketch).cast("double")

    a, b = (periods.select(F.col("period").alias(f"period_{x}"), F.col("routes").alias(x)) for x in "ab")
    return a.join(b, F.col("period_a") < F.col("period_b")).select(
        "period_a", "period_b", count(F.col("a")).alias("routes_a"), count(F.col("b")).alias("routes_b"),
        count(F.theta_union("a", "b", SKETCH_SIZE)).alias("routes_either"),
        count(F.theta_intersection("a", "b")).alias("routes_both"))
