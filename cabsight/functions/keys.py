"""Grouping keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_BOROUGH = "Unknown"


def borough_key(c: Column) -> Column:
    """The borough as reports group it: NULL or empty (an unmatched zone) is ``Unknown``.

    ``N/A`` is a real borough of the zone lookup and stays its own group.
    """
    return F.coalesce(F.nullif(c, F.lit("")), F.lit(UNKNOWN_BOROUGH))
