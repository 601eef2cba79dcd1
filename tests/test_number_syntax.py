"""Property test: the ingest's number conversions agree with Python's int() and float().

Strings are generated from a grammar of signs, digits, underscores, points,
exponents, special words and padding, then converted by Spark in one pass and
by a plain-Python model of the rules.
"""

import math

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cabsight.functions import numbers

INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1

digits = st.text(alphabet="0123456789", min_size=1, max_size=4)
group = st.lists(digits, min_size=1, max_size=3).map("_".join)
sign = st.sampled_from(["", "+", "-"])
pad = st.sampled_from(["", " ", "\t", "  "])
exponent = st.one_of(st.just(""), st.tuples(st.sampled_from(["e", "E"]), sign, group).map("".join))
fraction = st.one_of(st.just(""), st.just("."), group.map(lambda g: "." + g))
number = st.one_of(
    st.tuples(sign, group, fraction, exponent).map("".join),
    st.tuples(sign, group.map(lambda g: "." + g), exponent).map("".join),
)
special = st.tuples(sign, st.sampled_from(["nan", "NaN", "inf", "Infinity", "INF", "infinity"])).map("".join)
junk = st.sampled_from(["", "abc", "--", "12,50", "N/A", "1__0", "_1", "1_", ".", "e5", "1e", "0x10", "1 2",
                        "1.2.3", "++1", "inf5", "nanx"])
texts = st.tuples(pad, st.one_of(number, special, junk), pad).map("".join)


def py_strict_int(s):
    try:
        if any(ch in s for ch in ".eE") or "inf" in s.lower() or "nan" in s.lower():
            return None
        v = int(s)
    except ValueError:
        return None
    return v if INT_MIN <= v <= INT_MAX else None


def py_truncating_int(s):
    try:
        f = float(s)
    except ValueError:
        return None
    if not math.isfinite(f):
        return None
    v = int(f)
    return v if INT_MIN <= v <= INT_MAX else None


def py_float32(s):
    try:
        return float(np.float32(float(s)))
    except ValueError:
        return None


def same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    return a == b


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(texts, min_size=50, max_size=150))
def test_conversions_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    rows = df.select("s", numbers.strict_int(F.col("s")).alias("i"), numbers.truncating_int(F.col("s")).alias("t"),
                     numbers.float32(F.col("s")).alias("f")).collect()
    for r in rows:
        assert same(r.i, py_strict_int(r.s)), (r.s, r.i)
        assert same(r.t, py_truncating_int(r.s)), (r.s, r.t)
        assert same(r.f, py_float32(r.s)), (r.s, r.f)


# Date-time texts built from a grammar of the trip format and its usual variants.
month = st.integers(min_value=0, max_value=14).map(str)
day = st.integers(min_value=0, max_value=32).map(str)
year = st.sampled_from(["2019", "2020", "20", "02020"])
hour = st.integers(min_value=0, max_value=25).map(str)
minute = st.sampled_from(["00", "05", "5", "59", "60", "7"])
tail = st.sampled_from(["", "", "", ":00", " ", "x"])
zero_pad = st.sampled_from(["", "0"])
stamp = st.one_of(
    st.tuples(zero_pad, month, st.just("/"), zero_pad, day, st.just("/"), year, st.just(" "), zero_pad, hour,
              st.just(":"), minute, tail).map("".join),
    st.sampled_from(["", "n/a", "2020-01-15 09:00:00", "1/15/2020  9:00", "1/15/2020T9:00"]),
)


def py_trip_time(s):
    import datetime
    import re
    if not re.fullmatch(r"\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}", s):
        return None
    try:
        return datetime.datetime.strptime(s, "%m/%d/%Y %H:%M")
    except ValueError:
        return None


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(stamp, min_size=50, max_size=150))
def test_trip_time_parsing_matches_strptime(spark, values):
    from cabsight.functions import times
    df = spark.createDataFrame([(v,) for v in values], "s string")
    for r in df.select("s", times.parse_trip_time(F.col("s")).alias("t")).collect():
        assert r.t == py_trip_time(r.s), (r.s, r.t)
