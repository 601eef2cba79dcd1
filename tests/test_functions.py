"""Column expressions: number syntax, time parsing, money rounding, text cleanup."""

import datetime

import pytest
from pyspark.sql import functions as F

from cabsight.functions import money, numbers, times


def one_col(spark, values, fn, ddl="s string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(fn(F.col(df.columns[0]))).collect()]


def test_strict_int_refuses_points_and_junk(spark):
    got = one_col(spark, ["1", " 2 ", "+3", "-4", "1_000", "1.0", "1e3", "abc", "", None, "1__0", "99999999999"],
                  numbers.strict_int)
    assert got == [1, 2, 3, -4, 1000, None, None, None, None, None, None, None]


def test_truncating_int_takes_finite_numbers(spark):
    got = one_col(spark, ["1.9", "-1.9", "2", "1e1", "inf", "nan", "abc", "", "7.0"], numbers.truncating_int)
    assert got == [1, -1, 2, 10, None, None, None, None, 7]


def test_float32_specials_and_junk(spark):
    got = one_col(spark, ["12.50", " 3 ", "NaN", "-inf", "Infinity", "12,50", "--", "N/A", "1_000.5", ".5", "5."],
                  numbers.float32)
    assert got[0] == pytest.approx(12.5) and got[1] == 3.0
    assert got[2] != got[2]
    assert got[3] == float("-inf") and got[4] == float("inf")
    assert got[5:8] == [None, None, None]
    assert got[8] == pytest.approx(1000.5) and got[9] == 0.5 and got[10] == 5.0


def test_float32_or_zero_defaults_only_missing_or_empty(spark):
    got = one_col(spark, [None, "", "2.5", "abc"], numbers.float32_or_zero)
    assert got == [0.0, 0.0, 2.5, None]


def test_trip_time_parsing_is_strict(spark):
    got = one_col(spark, ["1/15/2020 9:05", "01/05/2020 23:59", "2020-01-15 09:00:00", "1/15/2020 9:05:00",
                          "2/30/2020 1:00", "1/1/2020 24:00", "", "n/a", "1/15/20 9:05"], times.parse_trip_time)
    assert got[0] == datetime.datetime(2020, 1, 15, 9, 5)
    assert got[1] == datetime.datetime(2020, 1, 5, 23, 59)
    assert got[2:] == [None] * 7


def test_duration_ignores_daylight_saving(spark):
    df = spark.createDataFrame([("3/8/2020 1:50", "3/8/2020 3:10")], "a string, b string")
    out = df.select(times.minutes_between(times.parse_trip_time(F.col("a")), times.parse_trip_time(F.col("b"))))
    assert out.first()[0] == 80.0


def test_cents_round_half_up_and_nan_is_null(spark):
    got = one_col(spark, [12.8, 0.125, float("nan"), None, 1e20, 1e30, float("inf")], money.cents, ddl="v float")
    assert [None if g is None else float(g) for g in got] == [12.8, 0.13, None, None, pytest.approx(1e20, rel=1e-6), None, None]
    amounts = [12.8, 1e20, 1e30, -1e30, float("inf"), float("nan"), None]
    assert one_col(spark, amounts, money.is_too_large, ddl="v float") == [False, False, True, True, False, False, False]


@pytest.mark.parametrize("total,count,expected", [
    ("10.00", 3, 3.33), ("10.01", 2, 5.01), ("0.05", 2, 0.03), ("-0.05", 2, -0.03), ("0.00", 0, None),
    ("7.00", 7, 1.0)])
def test_mean_half_up_is_exact(spark, total, count, expected):
    df = spark.createDataFrame([(total, count)], "t string, n long")
    got = df.select(money.mean_half_up(F.col("t").cast("decimal(28,2)"), F.col("n"))).first()[0]
    assert got == expected
