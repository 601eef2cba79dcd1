"""Flows, trips under way, late arrivals and zone changes on a few hand-worked rows."""

from datetime import date, datetime as dt

from cabsight.operators.arrivals import late_arrivals_by_day, revenue_restatements
from cabsight.operators.movements import peak_trips_under_way, zone_hour_balance
from cabsight.operators.zones import zone_changes

TRIP = ("pu_location_id int, do_location_id int, pickup_ts timestamp_ntz, dropoff_ts timestamp_ntz,"
        " trip_duration_min double")


def _trips(spark):
    day = lambda h, m: dt(2020, 1, 5, h, m)
    return spark.createDataFrame([
        (1, 2, day(9, 50), day(10, 10), 20.0),
        (1, 1, day(10, 10), day(10, 20), 10.0),   # starts as the first one ends
        (2, 1, day(10, 15), day(12, 0), 105.0),
        (3, 1, None, day(10, 30), None),
    ], TRIP)


def test_zone_hour_balance(spark):
    got = {(r[0], r[1].hour): tuple(r)[2:] for r in zone_hour_balance(_trips(spark)).collect()}
    assert got == {(1, 9): (1, 0, -1), (1, 10): (1, 2, 1), (2, 10): (1, 1, 0), (1, 12): (0, 1, 1)}


def test_peak_trips_under_way(spark):
    got = {r[0].hour: tuple(r)[1:] for r in peak_trips_under_way(_trips(spark)).collect()}
    assert got == {9: (1, 10), 10: (2, 65), 11: (1, 60)}


def test_arrivals(spark):
    trips = spark.createDataFrame([
        (dt(2020, 1, 1, 8), dt(2020, 1, 1, 9), 10.1),
        (dt(2020, 1, 1, 8), dt(2020, 1, 2, 8), 5.0),                 # exactly a day
        (dt(2020, 1, 1, 8), dt(2020, 1, 2, 8, 0, 30), float("inf")),
        (dt(2020, 1, 3, 8), dt(2020, 1, 3, 7), 1.0),                  # stamped before its pickup
        (None, dt(2020, 1, 3, 7), 2.0),
    ], "pickup_ts timestamp_ntz, kafka_timestamp timestamp_ntz, total_amount float")
    late = sorted(tuple(r) for r in late_arrivals_by_day(trips).collect())
    assert late == [(date(2020, 1, 1), 3, 1, 1440.5), (date(2020, 1, 3), 1, 0, -60.0)]
    grown = sorted((tuple(r) for r in revenue_restatements(trips).collect()), key=str)
    assert grown == sorted([
        (date(2020, 1, 1), date(2020, 1, 1), 1, 10.1, 1, 10.1), (date(2020, 1, 1), date(2020, 1, 2), 2, 5.0, 3, 15.1),
        (date(2020, 1, 3), date(2020, 1, 3), 1, 1.0, 1, 1.0), (None, date(2020, 1, 3), 1, 2.0, 1, 2.0)], key=str)


def test_zone_changes(spark):
    shape = "location_id long, borough string, zone string, service_zone string"
    old = spark.createDataFrame([(1, "A", "x", "s"), (2, "A", None, "s"), (3, "A", "", "s"), (4, "B", "y", "s")], shape)
    new = spark.createDataFrame([(1, "A", "x", "t"), (2, "A", None, "s"), (3, "A", None, "s"), (5, None, "z", "s")], shape)
    got = sorted(tuple(r) for r in zone_changes(old, new).collect())
    assert got == [(3, "changed", "A", "A", "", None), (4, "removed", "B", None, "y", None),
                   (5, "added", None, None, None, "z")]
