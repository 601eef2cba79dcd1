"""Pair each document with the next one in key order, without a global sort.

Key quantiles cut the table into ranges. Each range is sorted in its own task, and
the first document of a range is also sent to the range before it, so that only
one short row per range crosses a border.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabsight.llm.arrow import blocks
from cabsight.llm.ranges import key_place


def with_next(df: DataFrame, key: str, text: str, schema: str,
              compute: Callable[[pa.Array, pa.Array], list]) -> DataFrame:
    """Apply ``compute`` to the keys and texts of documents, in order of falling key.

    ``compute`` gets n keys and n + 1 texts: those of the n documents and of the
    document after the last of them. The last document of the table is followed
    by the first. A null text counts as empty; rows without a key come last;
    rows with equal keys follow each other in order of their texts. An empty
    table gives an empty result. ``schema`` names the columns of the result.
    """
    spark = df.sparkSession
    order = F.coalesce(key_place(df, key), F.lit(float("-inf")))
    rows = df.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"), order.alias("place"))
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), rows.rdd.getNumPartitions())
    cuts = np.unique(rows.where(F.col("key").isNotNull())
                     .approxQuantile("place", [i / parts for i in range(1, parts)], 0.2 / parts) or [0.0])

    @F.pandas_udf("int")
    def range_of(place: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(-cuts[::-1], -place.to_numpy()).astype(np.int32))

    heads = dict(rows.groupBy(range_of("place")).agg(F.max("place")).collect())
    filled = sorted(heads)
    # The first place of each range, and the range that ends just before it.
    before = pd.Series({heads[r]: filled[i - 1] for i, r in enumerate(filled)}, dtype="float64")

    @F.pandas_udf("array<struct<range: int, extra: int>>")
    def targets(place: pd.Series) -> pd.Series:
        own = np.searchsorted(-cuts[::-1], -place.to_numpy()).tolist()
        also = before.reindex(place).tolist()
        return pd.Series([[{"range": r, "extra": 0}] + ([{"range": int(b), "extra": 1}] if b == b else [])
                          for r, b in zip(own, also, strict=True)])

    def run(batches):
        held = None
        for batch in blocks(batches):
            batch = pa.Table.from_batches([b for b in (held, batch) if b is not None]).combine_chunks().to_batches()[0]
            for part in _runs(batch):
                # An extra row only follows others; of several, the first one does.
                extra = np.asarray(part.column(3).to_numpy())
                n = int(np.argmax(extra)) if extra.any() else len(extra) - 1
                if n:
                    yield pa.RecordBatch.from_arrays(compute(part.column(0)[:n], part.column(1)[:n + 1]), names=names)
                held = part.slice(n)

    names = [f.split()[0] for f in schema.split(", ")]
    dealt = (rows.withColumn("target", F.explode(targets("place")))
             .select("key", "text", "target.range", "target.extra", "place")
             .repartition(parts, "range").sortWithinPartitions("range", "extra", F.desc_nulls_last("key"), "text")
             .drop("place"))
    return dealt.mapInArrow(run, schema)


def _runs(batch: pa.RecordBatch):
    """The parts of a sorted batch that belong to one range each."""
    ranges = batch.column(2).to_numpy()
    edges = np.flatnonzero(np.r_[True, ranges[1:] != ranges[:-1], True])
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        yield batch.slice(int(a), int(b - a))
