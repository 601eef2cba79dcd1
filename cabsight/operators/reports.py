"""The three borough reports and their totals.

All are partial-plus-final hash aggregations: each task pre-aggregates its
rows, so a borough holding most trips costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabsight.functions.keys import borough_key
from cabsight.functions.money import as_money, exact_sum, mean_half_up
from cabsight.operators.quality import DEFAULT_RULES, Rule, label_anomalies


def _keyed(df: DataFrame, borough_col: str) -> DataFrame:
    return df.withColumn("borough", borough_key(F.col(borough_col)))


def trips_per_borough(joined: DataFrame, borough_col: str = "pu_borough") -> DataFrame:
    """Report 1: joined trips per borough key (unmatched and empty are ``Unknown``)."""
    return (_keyed(joined, borough_col).groupBy("borough")
            .agg(F.count(F.lit(1)).alias("trip_count")))


def trips_per_borough_order() -> list[Column]:
    return [F.desc("trip_count"), F.asc("borough")]


def revenue_aggregates() -> list[Column]:
    return [
        exact_sum(F.col("total_amount")).alias("_revenue"),
        exact_sum(F.col("fare_amount")).alias("_fares"),
        exact_sum(F.col("tip_amount")).alias("_tips"),
        F.count(F.lit(1)).alias("trip_count"),
    ]


def revenue_columns(key: list[str]) -> list[Column]:
    return [
        *[F.col(k) for k in key],
        as_money(F.col("_revenue")).alias("total_revenue"),
        as_money(F.col("_fares")).alias("total_fares"),
        as_money(F.col("_tips")).alias("total_tips"),
        F.col("trip_count"),
        mean_half_up(F.col("_revenue"), F.col("trip_count")).alias("avg_revenue_per_trip"),
    ]


def revenue_per_borough(joined: DataFrame, borough_col: str = "pu_borough") -> DataFrame:
    """Report 2: exact sums of total, fare and tip, trip count and mean total per trip.

    Amounts are rounded to cents before summing (NULL or NaN adds 0); the mean
    divides the exact total by the count and rounds half up.
    """
    return (_keyed(joined, borough_col).groupBy("borough").agg(*revenue_aggregates())
            .select(*revenue_columns(["borough"])))


def revenue_order() -> list[Column]:
    return [F.desc("total_revenue"), F.asc("borough")]


def anomaly_labels(anomalies: DataFrame, rules: list[Rule] = DEFAULT_RULES,
                   fallback: str | None = None, borough_col: str | None = "pu_borough") -> DataFrame:
    """One row per anomalous trip and label, with its ``borough`` key.

    When ``borough_col`` is absent from the input (the stored anomalies carry no
    zones), every label falls under ``Unknown``.
    """
    labelled = label_anomalies(anomalies, rules, fallback)
    source = F.col(borough_col) if borough_col and borough_col in anomalies.columns else F.lit(None)
    return labelled.withColumn("borough", borough_key(source.cast("string")))


def anomaly_counts(labels: DataFrame) -> DataFrame:
    """Report 3: anomalous trips per borough and label; a trip counts once per label."""
    return labels.groupBy("borough", "anomaly_type").agg(F.count(F.lit(1)).alias("count"))


def anomaly_counts_order() -> list[Column]:
    return [F.asc("borough"), F.desc("count"), F.asc("anomaly_type")]


def anomaly_counts_as_coded_order() -> list[Column]:
    return [F.desc("count"), F.asc("anomaly_type")]


def anomaly_subtotals(labels: DataFrame) -> DataFrame:
    """Label counts per borough plus one subtotal row per borough (labels, not trips)."""
    rolled = (labels.rollup("borough", "anomaly_type")
              .agg(F.count(F.lit(1)).alias("count"), F.grouping_id().alias("_level")))
    return (rolled.filter(F.col("_level") < 3)
            .select("borough",
                    F.when(F.col("_level") == 0, F.col("anomaly_type")).alias("anomaly_type"),
                    (F.col("_level") == 1).alias("is_subtotal"),
                    "count"))


def subtotals_from_counts(counts: DataFrame) -> DataFrame:
    """Subtotal rows from an already aggregated label count report (tiny input)."""
    per_label = counts.select("borough", "anomaly_type", F.lit(False).alias("is_subtotal"), "count")
    per_borough = (counts.groupBy("borough").agg(F.sum("count").cast("long").alias("count"))
                   .select("borough", F.lit(None).cast("string").alias("anomaly_type"),
                           F.lit(True).alias("is_subtotal"), "count"))
    return per_label.unionByName(per_borough)


def anomaly_grand_total(flagged: DataFrame, rules: list[Rule] = DEFAULT_RULES) -> DataFrame:
    """Anomalous trips (each once) and labels over flagged complete trips, in one pass."""
    fired = sum((F.when(r.predicate(), 1).otherwise(0) for r in rules), F.lit(0))
    return flagged.agg(
        F.count_if(F.col("is_anomaly")).alias("anomalous_trips"),
        F.coalesce(F.sum(F.when(F.col("is_anomaly"), fired)), F.lit(0)).cast("long").alias("label_count"),
    )
