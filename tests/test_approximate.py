"""Approximate statistics against brute-force answers over the same rows."""

import bisect
import math

from cabsight.plans import catalog


def _by_borough(rows, value):
    out = {}
    for r in rows:
        v = r[value]
        if v is not None:
            out.setdefault(r["pu_key"], []).append(float(v))
    return {k: sorted(v) for k, v in out.items()}


def _rank_ok(sorted_values, reported, q, tolerance):
    n = len(sorted_values)
    exact_rank = max(1, math.ceil(q * n))
    lo = bisect.bisect_left(sorted_values, reported) + 1
    hi = bisect.bisect_right(sorted_values, reported)
    assert lo <= hi, "reported value is not one of the group's values"
    return min(abs(r - exact_rank) for r in (lo, hi)) <= tolerance * n or lo <= exact_rank <= hi


def test_fare_percentiles_within_rank_error(spark, sf001):
    rows = catalog.archive_sets(spark, sf001).keyed().select("pu_key", "fare_amount").collect()
    exact = _by_borough(rows, "fare_amount")
    for r in catalog.fare_percentiles_by_borough(spark, sf001).collect():
        values = exact[r.borough]
        assert r.trip_count == len(values)
        for q, v in [(0.5, r.fare_p50), (0.9, r.fare_p90), (0.99, r.fare_p99)]:
            assert _rank_ok(values, v, q, 0.001), (r.borough, q, v)


def test_duration_percentiles_within_rank_error(spark, sf001):
    rows = catalog.archive_sets(spark, sf001).keyed().select("pu_key", "trip_duration_min").collect()
    exact = _by_borough(rows, "trip_duration_min")
    got = catalog.trip_duration_percentiles(spark, sf001).collect()
    assert {r.borough for r in got} == set(exact)
    for r in got:
        values = exact[r.borough]
        assert r.trips_with_duration == len(values)
        assert _rank_ok(values, r.duration_p50, 0.5, 0.001) and _rank_ok(values, r.duration_p90, 0.9, 0.001)


def test_distinct_routes_within_five_percent(spark, sf001):
    clean = catalog.archive_sets(spark, sf001).clean
    exact = clean.select("pu_location_id", "do_location_id").distinct().count()
    (r,) = catalog.distinct_routes_estimate(spark, sf001).collect()
    assert r.joined_trips == clean.count()
    assert abs(r.distinct_routes - exact) <= 0.05 * exact
