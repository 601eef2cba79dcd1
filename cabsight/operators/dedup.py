"""Removing repeated trips from the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabsight.schemas import TRIP_COLUMNS


def deduplicate_trips(archive: DataFrame, fields: list[str] = TRIP_COLUMNS) -> DataFrame:
    """One row per distinct trip (equal in all 18 fields) with its earliest arrival.

    Grouping treats NULL as equal to NULL and NaN as equal to NaN. It is a
    hash aggregation with map-side combine: copies collapse inside each task
    before the shuffle, so even a trip repeated across a third of the archive
    sends one row per task.
    """
    return (archive.groupBy(*fields)
            .agg(F.min("kafka_timestamp").alias("kafka_timestamp"))
            .select(*fields, "kafka_timestamp"))
