"""Comparison helpers: results as multisets of rows with tolerant floats."""

from __future__ import annotations

import datetime
import math
from decimal import Decimal

from pyspark.sql import types as T


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, (int, float, Decimal)):
        return round(float(v), 4)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def bag(rows) -> list:
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def duck_rows(con, sql: str, columns: list[str]) -> list:
    rel = con.sql(sql)
    idx = [rel.columns.index(c) for c in columns]
    return [tuple(r[i] for i in idx) for r in rel.fetchall()]


def schema_of(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])
