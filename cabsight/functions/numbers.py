"""Text-to-number conversions of the file ingest, done with SQL expressions.

The accepted syntax is that of the ingest's typed conversions: an optional
sign, digits with single underscores between them, an optional fraction and
exponent, and surrounding white space ignored.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from cabsight.functions.text import strip

_DIGITS = r"[0-9]+(?:_[0-9]+)*"
INTEGER_PATTERN = rf"^[+-]?{_DIGITS}$"
NUMBER_PATTERN = (
    rf"^[+-]?(?:{_DIGITS}(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})(?:[eE][+-]?{_DIGITS})?$"
)
NAN_PATTERN = r"(?i)^[+-]?nan$"
INFINITY_PATTERN = r"(?i)^[+-]?inf(?:inity)?$"


def _plain(text: Column) -> Column:
    return F.replace(text, F.lit("_"), F.lit(""))


def _with_or_without_space(convert: Callable[[Column], Column], c: Column) -> Column:
    """Few fields have white space around their number, so only what doesn't convert is stripped."""
    return F.coalesce(convert(c), convert(strip(c)))


def strict_int(c: Column) -> Column:
    """Integer text without point or exponent; anything else (``1.0``) is NULL."""
    return _with_or_without_space(lambda s: F.when(s.rlike(INTEGER_PATTERN), _plain(s).try_cast("int")), c)


def truncating_int(c: Column) -> Column:
    """Any finite number, truncated toward zero (``1.9`` is 1); else NULL."""
    return _with_or_without_space(
        lambda s: F.when(s.rlike(NUMBER_PATTERN), _plain(s).try_cast("double").try_cast("int")), c)


def float32(c: Column) -> Column:
    """A number, or nan / inf / infinity in any case, as a 32-bit float; else NULL."""
    s = strip(c)
    special = (
        F.when(s.rlike(NAN_PATTERN), F.lit(float("nan")).cast("float"))
        .when(s.rlike(INFINITY_PATTERN) & s.startswith("-"), F.lit(float("-inf")).cast("float"))
        .when(s.rlike(INFINITY_PATTERN), F.lit(float("inf")).cast("float"))
    )
    number = _with_or_without_space(
        lambda s: F.when(s.rlike(NUMBER_PATTERN), _plain(s).try_cast("double").cast("float")), c)
    return F.coalesce(number, special)


def float32_or_zero(c: Column) -> Column:
    """As :func:`float32`, but a missing or empty field is 0.0."""
    return F.when(c.isNull() | (c == ""), F.lit(0.0).cast("float")).otherwise(float32(c))


def not_nan(c: Column) -> Column:
    """The value with NaN read as NULL, so that comparisons on it stay unknown."""
    return F.nanvl(c.cast("double"), F.lit(None).cast("double"))
