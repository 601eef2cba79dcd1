"""The shared trip plan: typed trips -> complete -> measures -> flag -> split -> zones.

Every report starts from these frames, so the completeness gate, the time
parsing and the rules are defined once for the stream, the archive and the
file ingest.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabsight.functions.keys import borough_key
from cabsight.operators.quality import (
    DEFAULT_RULES, Rule, derive_measures, drop_incomplete, flag_anomalies, split_anomalies,
)
from cabsight.operators.zones import fits_broadcast, with_zone, with_zones
from cabsight.schemas import CLEAN_COLUMNS


def annotate(trips: DataFrame, rules: list[Rule] = DEFAULT_RULES) -> DataFrame:
    """Complete trips with pickup_ts, dropoff_ts, trip_duration_min, tip_pct and is_anomaly."""
    return flag_anomalies(derive_measures(drop_incomplete(trips)), rules)


@dataclass
class TripSets:
    """The quality stage's outputs for one input."""

    flagged: DataFrame   # every complete trip, with is_anomaly
    clean: DataFrame     # complete trips no rule flags
    anomalies: DataFrame  # complete trips some rule flags, with is_anomaly
    zones: DataFrame

    def joined(self) -> DataFrame:
        """Clean trips with pickup and dropoff borough and zone names."""
        return with_zones(self.clean, self.zones)

    def keyed(self, roles: tuple[str, ...] = ("pu",), frame: str = "clean") -> DataFrame:
        """A frame with borough keys for the given roles: ``pu_key`` / ``do_key``.

        Each role adds its zone's borough and name (``pu_borough``, ``pu_zone``)
        and the NULL-safe key (unmatched or empty boroughs are ``Unknown``). The
        zone table is counted once and broadcast when it fits.
        """
        df = getattr(self, frame)
        small = fits_broadcast(self.zones)
        for role in roles:
            df = with_zone(df, self.zones, role, small).withColumn(
                f"{role}_key", borough_key(F.col(f"{role}_borough")))
        return df


def trip_sets(trips: DataFrame, zones: DataFrame, rules: list[Rule] = DEFAULT_RULES,
              keep: list[str] | None = None) -> TripSets:
    """Run the quality stage; ``keep`` names extra columns (e.g. message coordinates)."""
    flagged = annotate(trips, rules)
    normal, anomalous = split_anomalies(flagged)
    lead = keep or []
    return TripSets(
        flagged=flagged,
        clean=normal.select(*lead, *CLEAN_COLUMNS),
        anomalies=anomalous.select(*lead, *CLEAN_COLUMNS, "is_anomaly"),
        zones=zones,
    )

