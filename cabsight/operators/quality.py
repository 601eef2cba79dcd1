"""Completeness gate, derived measures, quality rules and the quarantine split.

These operators work on any DataFrame with the 18 trip fields, batch or
streaming, and never raise on bad values: unparseable times become NULL and a
rule on a NULL or NaN value stays silent.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabsight.functions.numbers import not_nan
from cabsight.functions.times import TRIP_TIME_PATTERN, minutes_between, parse_trip_time
from cabsight.schemas import FLOAT_FIELDS, REQUIRED_FIELDS


def is_complete(required: list[str] = REQUIRED_FIELDS) -> Column:
    """True when every required field is present and, for numbers, not NaN."""
    checks = []
    for name in required:
        c = F.col(name)
        checks.append(c.isNotNull() & ~F.isnan(c) if name in FLOAT_FIELDS else c.isNotNull())
    return reduce(lambda a, b: a & b, checks)


def drop_incomplete(df: DataFrame, required: list[str] = REQUIRED_FIELDS) -> DataFrame:
    """Keep trips whose required fields are all present and not NaN.

    Empty date-time text counts as present; zero, negative and extreme values
    pass here and are judged by the quality rules.
    """
    return df.filter(is_complete(required))


def with_trip_times(df: DataFrame, pattern: str = TRIP_TIME_PATTERN) -> DataFrame:
    """Add ``pickup_ts`` and ``dropoff_ts`` parsed from the date-time text.

    The two times are produced by a one-row generator. Filters on them (the
    duration rules) then stay above it instead of being inlined, so each text
    is parsed once per row, not once per rule that reads it.
    """
    times = F.struct(parse_trip_time(F.col("pickup_datetime"), pattern).alias("pickup_ts"),
                     parse_trip_time(F.col("dropoff_datetime"), pattern).alias("dropoff_ts"))
    return df.select("*", F.inline(F.array(times)))


def with_duration(df: DataFrame) -> DataFrame:
    """Add ``trip_duration_min``: dropoff minus pickup in minutes, possibly <= 0 or NULL."""
    return df.withColumn("trip_duration_min", minutes_between(F.col("pickup_ts"), F.col("dropoff_ts")))


def tip_pct() -> Column:
    """Tip as a percentage of a positive fare, unrounded; 0.0 when the fare is not positive."""
    fare = F.col("fare_amount").cast("double")
    tip = F.col("tip_amount").cast("double")
    return F.when(fare > 0, tip / fare * F.lit(100.0)).otherwise(F.lit(0.0))


def with_tip_pct(df: DataFrame) -> DataFrame:
    return df.withColumn("tip_pct", tip_pct())


def derive_measures(df: DataFrame, pattern: str = TRIP_TIME_PATTERN) -> DataFrame:
    """Times, duration and tip percentage of complete trips."""
    return with_tip_pct(with_duration(with_trip_times(df, pattern)))


@dataclass(frozen=True)
class Rule:
    """One quality rule: a label and the predicate that fires it."""

    name: str
    predicate: Callable[[], Column]


def _measure(name: str) -> Column:
    return not_nan(F.col(name))


def default_rules(fare_max: float = 500.0, distance_max: float = 100.0,
                  passengers_max: int = 6, duration_max: float = 180.0,
                  duration_min: float = 1.0) -> list[Rule]:
    """The ten rules with adjustable thresholds; bounds themselves pass.

    A NULL or NaN measure makes its rule unknown, which counts as not firing.
    """
    return [
        Rule("fare_too_high", lambda: _measure("fare_amount") > fare_max),
        Rule("fare_zero_or_negative", lambda: _measure("fare_amount") <= 0),
        Rule("distance_too_high", lambda: _measure("trip_distance") > distance_max),
        Rule("distance_zero_or_negative", lambda: _measure("trip_distance") <= 0),
        Rule("too_many_passengers", lambda: F.col("passenger_count") > passengers_max),
        Rule("no_passengers", lambda: F.col("passenger_count") <= 0),
        Rule("negative_tip", lambda: _measure("tip_amount") < 0),
        Rule("negative_total", lambda: _measure("total_amount") < 0),
        Rule("duration_too_long", lambda: F.col("trip_duration_min") > duration_max),
        Rule("duration_too_short", lambda: F.col("trip_duration_min") < duration_min),
    ]


DEFAULT_RULES = default_rules()
FALLBACK_LABEL = "unknown_anomaly"


def _zero_if_null(name: str) -> Column:
    # Missing measures read as 0; NaN stays NaN and, as in plain float
    # comparison, fires nothing.
    return not_nan(F.coalesce(F.col(name).cast("double"), F.lit(0.0)))


def as_coded_rules() -> list[Rule]:
    """The legacy labelling of the anomaly report, kept to reconcile with reports made by it.

    Missing measures read as 0, and ``duration_too_short`` needs
    ``0 < duration < 1``, which whole-minute durations never meet.
    """
    dur = F.coalesce(F.col("trip_duration_min"), F.lit(0.0))
    return [
        Rule("fare_too_high", lambda: _zero_if_null("fare_amount") > 500),
        Rule("fare_zero_or_negative", lambda: _zero_if_null("fare_amount") <= 0),
        Rule("distance_too_high", lambda: _zero_if_null("trip_distance") > 100),
        Rule("distance_zero_or_negative", lambda: _zero_if_null("trip_distance") <= 0),
        Rule("too_many_passengers", lambda: F.coalesce(F.col("passenger_count"), F.lit(0)) > 6),
        Rule("no_passengers", lambda: F.coalesce(F.col("passenger_count"), F.lit(0)) <= 0),
        Rule("negative_tip", lambda: _zero_if_null("tip_amount") < 0),
        Rule("negative_total", lambda: _zero_if_null("total_amount") < 0),
        Rule("duration_too_long", lambda: dur > 180),
        Rule("duration_too_short", lambda: (dur > 0) & (dur < 1)),
    ]


def anomaly_flag(rules: list[Rule] = DEFAULT_RULES) -> Column:
    """OR of the rules; unknown counts as false, so the flag is never NULL."""
    return F.coalesce(reduce(lambda a, b: a | b, [r.predicate() for r in rules]), F.lit(False))


def flag_anomalies(df: DataFrame, rules: list[Rule] = DEFAULT_RULES) -> DataFrame:
    """Add the boolean ``is_anomaly``."""
    return df.withColumn("is_anomaly", anomaly_flag(rules))


def split_anomalies(flagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split flagged trips into (normal, anomalous): disjoint and exhaustive.

    Only the anomalous side keeps the ``is_anomaly`` column.
    """
    normal = flagged.filter(~F.col("is_anomaly")).drop("is_anomaly")
    anomalous = flagged.filter(F.col("is_anomaly"))
    return normal, anomalous


def label_array(rules: list[Rule], fallback: str | None = None) -> Column:
    """Names of the rules that fire, as an array; ``[fallback]`` when none does."""
    fired = F.array_compact(F.array(*[F.when(r.predicate(), F.lit(r.name)) for r in rules]))
    if fallback is None:
        return fired
    return F.when(F.size(fired) > 0, fired).otherwise(F.array(F.lit(fallback)))


def label_anomalies(df: DataFrame, rules: list[Rule] = DEFAULT_RULES,
                    fallback: str | None = None) -> DataFrame:
    """One row per trip and fired rule, in ``anomaly_type``; ``label_rank`` is 0 on a trip's first label.

    With the default rules every flagged trip has a label. ``fallback`` names
    the single label of a trip that fires none (the legacy rule set uses it).
    """
    return df.select("*", F.posexplode(label_array(rules, fallback)).alias("label_rank", "anomaly_type"))
