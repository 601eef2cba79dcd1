"""Zone history, shared routes, demand shifts, long-run shares and the forecast."""

import random
from collections import Counter
from datetime import date, datetime as dt, timedelta

import numpy as np
import pytest

from cabsight.operators import demand, routes, zone_history
from cabsight.plans import catalog
from cabsight.schemas import TRIP_SCHEMA, ZONE_TABLE_SCHEMA
from cabsight.session import fresh_dir
from pyspark.sql import functions as F

TRIP = "pu_location_id int, do_location_id int, pickup_ts timestamp_ntz"


def _full(spark, rows):
    """Trips with all 18 fields; rows differ in vendor, route and pickup time."""
    short = spark.createDataFrame(rows, "vendor_id int, pu_location_id int, do_location_id int, pickup_ts timestamp_ntz")
    rest = {f.name: F.lit(None).cast(f.dataType) for f in TRIP_SCHEMA if f.name not in short.columns}
    return short.withColumns(rest)


def test_each_trip_gets_the_names_valid_at_its_pickup(spark):
    def zones(*rows):
        return spark.createDataFrame([(i, b, z, "x") for i, b, z in rows], ZONE_TABLE_SCHEMA)

    path, march, april = fresh_dir(spark, "history"), dt(2020, 3, 1), dt(2020, 4, 1)
    zone_history.add_zone_delivery(zones((1, "A", "old"), (2, "B", " kept ")), path)
    zone_history.add_zone_delivery(zones((1, "A", "newest")), path, april)
    before = sorted(map(tuple, zone_history.read_zone_history(spark, path).collect()), key=str)
    # A belated delivery takes its place between the two and changes neither.
    zone_history.add_zone_delivery(zones((1, None, "new"), (3, "C", "added")), path, march)
    zone_history.add_zone_delivery(zones((1, None, "new"), (3, "C", "added")), path, march)
    history = zone_history.read_zone_history(spark, path)
    assert history.count() == 5
    assert {r[:5] for r in before} <= {tuple(r)[:5] for r in history.collect()}
    trips = spark.createDataFrame([
        (1, 2, march - timedelta(microseconds=1)), (1, 2, march), (3, 1, april - timedelta(minutes=1)), (1, 3, april),
        (1, 2, None), (9, None, march), (1, 2, march)], TRIP)
    found = [tuple(r)[2:] for r in zone_history.with_zones_at(trips, history).collect()]
    none = (None,) * 4
    assert sorted(found, key=str) == sorted([
        (march - timedelta(microseconds=1), "A", "old", "B", " kept "), (march, None, "new", None, None),
        (april - timedelta(minutes=1), "C", "added", None, "new"), (april, "A", "newest", None, None), (None, *none),
        (march, *none), (march, None, "new", None, None)], key=str)


def test_shareable_trips_equal_comparing_all_pairs(spark):
    random.seed(2)
    rows = [(i, random.choice((48, 48, 48, 7)), random.choice((1, 2)), dt(2020, 1, 1, 5) + timedelta(minutes=random.randrange(600)))
            for i in range(150)]
    rows += rows[:40] + [(900, 5, 5, dt(2020, 1, 1, 23, 57)), (901, 5, 5, dt(2020, 1, 2, 0, 2)), (902, 5, 5, None),
                         (903, 6, 5, dt(2020, 1, 1, 11, 58)), (904, 6, 5, dt(2020, 1, 1, 12, 4))]
    trips, want = {r for r in rows if r[3]}, {}
    for trip in trips:
        key = (trip[1], trip[3].replace(minute=0))
        near = any(o != trip and o[1:3] == trip[1:3] and abs(o[3] - trip[3]) <= timedelta(minutes=5) for o in trips)
        want[key] = tuple(np.add(want.get(key, (0, 0)), (1, near)))
    found = {tuple(r)[:2]: tuple(r)[2:] for r in routes.shareable_trips(_full(spark, rows)).collect()}
    assert found == want
    assert found[5, dt(2020, 1, 1, 23)] == (1, 1) and found[6, dt(2020, 1, 1, 12)] == (1, 0)


def test_route_summaries_answer_any_range_of_dates(spark, sf001):
    clean = catalog.archive_sets(spark, sf001).clean
    path = fresh_dir(spark, "summaries")
    half = F.col("fare_amount") > 12
    for name in ("a", "b", "b"):  # a date's trips arrive in two batches, one of them stored twice
        routes.add_route_summaries(clean.filter(half if name == "a" else ~half), path, name)
    stored = routes.read_route_summaries(spark, path)
    real = {}
    for r in clean.filter("pickup_ts IS NOT NULL").select(F.to_date("pickup_ts"), *routes.ROUTE).distinct().collect():
        real.setdefault(r[0], set()).add(r[1:])
    first, later = (date(2020, 1, 5), date(2020, 1, 20)), (date(2020, 2, 10), date(2020, 3, 3))
    period = F.when(F.col("pickup_date").between(*first), 1).when(F.col("pickup_date").between(*later), 2)
    row, = routes.route_overlap(routes.routes_per_period(stored, period)).collect()
    a, b = (set().union(*(real.get(x[0] + timedelta(i), set()) for i in range((x[1] - x[0]).days + 1))) for x in (first, later))
    assert row.routes_a == pytest.approx(len(a), rel=0.05) and row.routes_b == pytest.approx(len(b), rel=0.05)
    assert row.routes_either == pytest.approx(len(a | b), rel=0.05)
    assert row.routes_both == pytest.approx(len(a & b), abs=0.05 * len(a | b))


def _best_period(counts, weeks):
    """The period of greatest excess by trying every one."""
    usual = [sum(counts[h % 168::168]) for h in range(len(counts))]
    total = np.concatenate([[0], np.cumsum(np.array(counts) * weeks - usual)])
    best = max((int(total[e] - total[s]), s - e, -s) for s in range(len(counts)) for e in range(s + 1, len(counts) + 1))
    start, end = -best[2], -best[2] - best[1]
    return start, end, sum(counts[start:end]), sum(usual[start:end]) / weeks, best[0] / weeks


def test_demand_shifts_equal_trying_every_period(spark):
    random.seed(8)
    start, weeks = dt(2020, 1, 1), 2
    hours = {1: random.choices(range(weeks * 168), k=300) + [200] * 30 + [202] * 9, 2: [7, 7 + 168], 3: [5, 9],
             4: [weeks * 168 - 1], 5: random.choices(range(weeks * 168), k=20)}
    rows = [(zone, 1, start + timedelta(hours=h, minutes=random.randrange(60))) for zone, own in hours.items() for h in own]
    rows += [(1, 1, start - timedelta(minutes=1)), (9, 1, start + timedelta(days=14)), (9, 1, None)]
    found = {r[0]: tuple(r)[1:] for r in demand.demand_shifts(spark.createDataFrame(rows, TRIP), start, weeks).collect()}
    assert found.keys() == hours.keys()
    for zone, own in hours.items():
        seen = Counter(own)
        s, e, *figures = _best_period([seen[h] for h in range(weeks * 168)], weeks)
        assert found[zone] == (start + timedelta(hours=s), start + timedelta(hours=e), *figures), zone


def test_long_run_shares_solve_the_equations(spark):
    random.seed(1)
    rows = [(random.choice((1, 2, 2, 3)), random.choice((1, 2, 4)), None) for _ in range(200)] + [(5, 5, None)] * 3
    trips = spark.createDataFrame(rows, TRIP)
    zones = sorted({z for r in rows for z in r[:2]})
    count = np.array([[sum(r[:2] == (i, j) for r in rows) for j in zones] for i in zones], float)
    out = count.sum(axis=1, keepdims=True)
    p = np.where(out > 0, count / np.maximum(out, 1), 1 / len(zones))
    want = np.linalg.solve(np.eye(len(zones)) - 0.85 * p.T, np.full(len(zones), 0.15 / len(zones)))
    for table in (trips, trips.union(trips)):
        found = {r[0]: r for r in demand.long_run_shares(table).collect()}
        assert [found[z].long_run_share for z in zones] == pytest.approx(want.tolist(), rel=1e-6)
        assert [found[z].pickup_share for z in zones] == pytest.approx((out[:, 0] / len(rows)).tolist())
    assert demand.long_run_shares(trips.limit(0)).count() == 0


def test_forecast_beats_last_week_and_ignores_the_future(spark, sf001):
    start = dt(2020, 3, 25)
    clean = catalog.archive_sets(spark, sf001).clean.select("pu_location_id", "pickup_ts").persist()
    found = demand.demand_forecast(clean, start).toPandas().set_index(["pu_location_id", "hour_start"])
    assert found.predicted_trips.min() >= 0 and found.notna().all().all()
    assert found.index.is_unique and (found.groupby(level=0).size() == 168).all()
    last = demand.demand_forecast(clean, start - timedelta(days=7)).toPandas()
    last["hour_start"] += timedelta(days=7)
    naive = last.set_index(["pu_location_id", "hour_start"]).actual_trips.reindex(found.index, fill_value=0)
    error = ((found.predicted_trips - found.actual_trips) ** 2).sum()
    assert error <= 0.7 * ((naive - found.actual_trips) ** 2).sum()
    assert found.predicted_trips.sum() == pytest.approx(found.actual_trips.sum(), rel=0.25)
    past = demand.demand_forecast(clean.filter(F.col("pickup_ts") < F.lit(start)), start).toPandas()
    assert past.predicted_trips.sum() == pytest.approx(found.predicted_trips.sum()) and past.actual_trips.sum() == 0
