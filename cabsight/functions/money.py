"""Exact money arithmetic.

Amounts arrive as 32-bit floats. Each is rounded half up to cents as a decimal,
sums are exact decimals, and only the final figure becomes a double, so totals
do not drift with row count or summation order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sums of it keep ten more digits, the most that a decimal holds.
CENTS_TYPE = "decimal(28,2)"


def cents(c: Column) -> Column:
    """The amount rounded half up to cents; NULL, NaN and infinities give NULL.

    So does an amount of 10^26 or more, which no meter sends: one such message must not
    stop a stream for good. :func:`is_too_large` finds these amounts, to count them.
    """
    return F.when(~F.isnan(c) & (F.abs(c) < float("inf")), c).try_cast(CENTS_TYPE)


def is_too_large(c: Column) -> Column:
    """Whether :func:`cents` sets a finite amount aside for its size."""
    return F.coalesce(~F.isnan(c) & (F.abs(c) < float("inf")) & c.try_cast(CENTS_TYPE).isNull(), F.lit(False))


def cents_or_zero(c: Column) -> Column:
    """As :func:`cents`, with NULL, NaN and infinities counted as 0.00."""
    return F.coalesce(cents(c), F.lit(0).cast(CENTS_TYPE))


def exact_sum(c: Column) -> Column:
    """Exact sum of an amount, NULL and NaN adding nothing; 0.00 over no rows."""
    return F.coalesce(F.sum(cents_or_zero(c)), F.lit(0).cast(CENTS_TYPE))


def as_money(total: Column) -> Column:
    """An exact decimal total as a double with two places."""
    return total.cast("double")


def mean_half_up(total: Column, count: Column) -> Column:
    """``total / count`` rounded half up (away from zero) to cents, exactly.

    Works on integer cents, so no intermediate rounding can move a half-cent.
    NULL when count is zero.
    """
    total_cents = (total * F.lit(100)).cast("decimal(38,0)")
    magnitude = F.abs(total_cents)
    # Decimal division rounds its quotient, so the floor may be off by one:
    # correct it from the remainder, then round on the exact remainder.
    guess = F.floor(magnitude / count)
    slack = magnitude - guess * count
    whole = (F.when(slack < 0, guess - 1)
             .when(slack >= count, guess + 1)
             .otherwise(guess))
    remainder = magnitude - whole * count
    rounded = whole + F.when(remainder * 2 >= count, F.lit(1)).otherwise(F.lit(0))
    signed = F.when(total_cents < 0, -rounded).otherwise(rounded)
    return F.when(count > 0, (signed.cast("decimal(38,0)") / F.lit(100)).cast("double"))
