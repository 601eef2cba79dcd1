"""Date-time parsing and durations on the wall clock."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month/day/year hour:minute, e.g. 1/15/2020 9:05 -- the trip file format.
TRIP_TIME_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})\z"


def parse_trip_time(c: Column, pattern: str = TRIP_TIME_PATTERN) -> Column:
    """Parse ``M/d/yyyy H:mm`` into a zone-less timestamp; other text gives NULL.

    One pattern match validates the text and one split yields month, day,
    year, hour and minute. An impossible date or time (February 30, hour 24)
    also gives NULL, never an error, so one bad row cannot stop a job.
    """
    parts = F.split(c, "[/ :]", 5)

    def part(i: int) -> Column:
        return F.try_element_at(parts, F.lit(i + 1)).try_cast("int")

    return F.when(
        c.rlike(pattern),
        F.try_make_timestamp_ntz(part(2), part(0), part(1), part(3), part(4), F.lit(0)),
    )


def minutes_between(start: Column, end: Column) -> Column:
    """``end - start`` in minutes as a double; zero or negative allowed, NULL if either is."""
    return F.timestamp_diff("SECOND", start, end) / F.lit(60.0)


def hour_start(ts: Column) -> Column:
    """The start of the wall-clock hour of a zone-less timestamp."""
    return F.to_date(ts).cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour(ts))


def iso_weekday(ts: Column) -> Column:
    """1 for Monday through 7 for Sunday."""
    return F.weekday(ts) + F.lit(1)


def epoch_seconds(ts: Column) -> Column:
    """Seconds of a zone-less timestamp since 1970 on the same clock, whatever the session's time zone."""
    return F.timestamp_diff("SECOND", F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), ts)
