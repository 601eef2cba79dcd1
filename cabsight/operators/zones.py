"""The zone dimension and the pickup / dropoff enrichment joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension tables at or below this many rows are sent whole to every task.
MAX_BROADCAST_ROWS = 100_000


def conform_zones(zone_table: DataFrame) -> DataFrame:
    """Rename the zone table for the joins: zone_location_id, borough, zone_name, service_zone."""
    return zone_table.select(
        F.col("location_id").alias("zone_location_id"),
        F.col("borough"),
        F.col("zone").alias("zone_name"),
        F.col("service_zone"),
    )


def fits_broadcast(dim: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """Whether ``dim`` holds at most ``max_rows`` rows (reads at most max_rows + 1)."""
    return dim.limit(max_rows + 1).count() <= max_rows


def zone_changes(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Zone ids that only one delivery has, or whose borough or name differs between the two.

    Text is compared exactly and NULL equals NULL. ``change`` is ``added``,
    ``removed`` or ``changed``.
    """
    def side(zones: DataFrame, prefix: str) -> DataFrame:
        return zones.select("location_id", F.col("borough").alias(f"{prefix}_borough"),
                            F.col("zone").alias(f"{prefix}_zone"), F.lit(True).alias(f"_{prefix}"))

    both = side(earlier, "old").join(side(later, "new"), "location_id", "full")
    same = (F.col("old_borough").eqNullSafe(F.col("new_borough"))
            & F.col("old_zone").eqNullSafe(F.col("new_zone")))
    change = (F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed")
              .when(~same, "changed"))
    return (both.withColumn("change", change).filter(F.col("change").isNotNull())
            .select("location_id", "change", "old_borough", "new_borough", "old_zone", "new_zone"))


def _zone_side(zones: DataFrame, role: str, broadcast: bool) -> DataFrame:
    side = conform_zones(zones).select(
        F.col("zone_location_id").alias(f"_{role}_zone_id"),
        F.col("borough").alias(f"{role}_borough"),
        F.col("zone_name").alias(f"{role}_zone"),
    )
    return F.broadcast(side) if broadcast else side


def with_zone(trips: DataFrame, zones: DataFrame, role: str,
              broadcast: bool | None = None) -> DataFrame:
    """Left-join one role (``pu`` or ``do``) of the trip to the zone dimension.

    Adds ``{role}_borough`` and ``{role}_zone``. Ids are matched by number;
    an unknown id keeps the trip with NULL names. Zone ids are unique, so the
    row count never changes. ``broadcast=None`` counts the zones first and
    broadcasts them only when they fit.
    """
    if broadcast is None:
        broadcast = fits_broadcast(zones)
    side = _zone_side(zones, role, broadcast)
    cond = F.col(f"{role}_location_id").cast("long") == F.col(f"_{role}_zone_id")
    return trips.join(side, cond, "left").drop(f"_{role}_zone_id")


def with_zones(trips: DataFrame, zones: DataFrame, broadcast: bool | None = None) -> DataFrame:
    """Pickup then dropoff enrichment: adds pu_borough, pu_zone, do_borough, do_zone."""
    if broadcast is None:
        broadcast = fits_broadcast(zones)
    return with_zone(with_zone(trips, zones, "pu", broadcast), zones, "do", broadcast)
