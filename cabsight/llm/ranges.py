"""Cut a table into ranges of a key, numbered in key order.

Keys are placed on a line of doubles only to choose the cuts. Neighbouring keys may
share a place, and then share a range; within a range, compare the keys themselves.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def key_place(df: DataFrame, key: str) -> Column:
    """A double that never falls as the key rises: a number's value, or the first six bytes of a text."""
    kind = df.schema[key].dataType
    if isinstance(kind, (T.StringType, T.BinaryType)):
        first = F.rpad(F.hex(F.substring(F.col(key).cast("binary"), 1, 6)), 12, "0")
        return F.conv(first, 16, 10).cast("double")
    return F.col(key).cast("double")


def key_ranges(df: DataFrame, key: str, parts: int) -> Callable[[Column], Column]:
    """A column function that numbers ``parts`` ranges of about as many rows each.

    The cuts are approximate quantiles of ``key``: ``parts`` numbers, whatever the
    size of the table. Larger keys have larger numbers; equal keys share one.
    """
    place = key_place(df, key)
    found = df.select(place.alias("place")).where(place.isNotNull()).approxQuantile(
        "place", [i / parts for i in range(1, parts)], 0.2 / parts)
    cuts = np.unique(np.array(found or [], np.float64))

    @F.pandas_udf("int")
    def number(places: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, places.to_numpy(), "right").astype(np.int32))

    return number


def hashed_sample(df: DataFrame, key: str, size: int) -> DataFrame:
    """At most ``size`` rows of ``df``, those whose keys have the smallest hashes.

    Equal tables give equal samples. Rows are first cut by a hash that about a quarter more
    of them pass, so what is sorted does not grow with the table or its partitions.
    """
    total, order = df.count(), F.xxhash64(key)
    share = (1.25 * size + 100) / max(total, 1)
    if share < 1:
        df = df.where(order <= F.lit(int(2**64 * share) - 2**63))
    return df.orderBy(order, key).limit(size)


def shuffle_partitions(df: DataFrame) -> int:
    """The session's number of shuffle partitions, sized for its data."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
