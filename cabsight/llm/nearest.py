"""Approximate nearest neighbours by multiprobe p-stable hashing.

A hash table projects unit vectors on a few random normal directions and cuts each
projection into steps; the step numbers name a bucket. A query visits its own bucket
and then perturbed ones, one step up or down in some directions, in order of their
estimated chance to hold its neighbours: the nearer the query lies to the borders it
crosses, the earlier. What all tables find is ranked by exact cosine.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabsight.llm.arrow import blocks
from cabsight.llm.ranges import shuffle_partitions
from cabsight.session import shared_root

TABLES, DIRECTIONS, STEP, PROBES = 6, 5, 1.5, 50
CELL_ROWS = 20_000

_CHANGES = np.array(list(product((-1, 0, 1), repeat=DIRECTIONS)))
_RADIX = 1000 ** np.arange(DIRECTIONS)


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float32).reshape(-1, size)


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1))[:, None]


def _projected(vectors: np.ndarray) -> np.ndarray:
    """Place of each vector on each table's directions, in steps."""
    random = np.random.default_rng(0)
    directions = random.normal(size=(vectors.shape[1], TABLES * DIRECTIONS))
    return ((_unit(vectors) @ directions) / STEP + random.uniform(size=TABLES * DIRECTIONS)).reshape(
        -1, TABLES, DIRECTIONS)


def _buckets(steps: np.ndarray) -> np.ndarray:
    return (steps.astype(np.int64) + 500) @ _RADIX


def probes(places: np.ndarray) -> np.ndarray:
    """The buckets that a query visits in one table, likeliest first."""
    below = places - np.floor(places)
    cost = np.where(_CHANGES < 0, below, np.where(_CHANGES > 0, 1 - below, 0)) ** 2
    return _buckets(np.floor(places) + _CHANGES[np.argsort(cost.sum(axis=1), kind="stable")[:PROBES]])


def _valid(df: DataFrame, key: str, vector: str) -> tuple[DataFrame, int]:
    """Rows whose vectors can be compared, as bytes of 32-bit floats, and their usual size."""
    size = df.select(F.mode(F.size(vector))).first()[0] or 1
    column = F.col(vector)
    usable = (F.size(column) == size) & F.forall(column, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(
        column, lambda x: x != 0)

    def run(batches):
        for batch in batches:
            flat = batch.column(1).flatten().to_numpy().astype(np.float32).reshape(-1, size)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([v.tobytes() for v in flat], pa.binary())],
                                             ["id", "vector"])

    rows = df.where(usable & F.col(key).isNotNull()).select(F.col(key).cast("long"), vector)
    return rows.mapInArrow(run, "id long, vector binary"), size


def nearest(df: DataFrame, queries: DataFrame, count: int = 5, key: str = "vec_id",
            vector: str = "embedding") -> DataFrame:
    """For each vector of ``queries``, the ``count`` nearest found in ``df``: ``query_id``, ``rank``,

    ``key`` and ``score``, the cosine of the original vectors in double precision.
    The nearest comes first; of equal scores, the smaller key. A query never finds
    its own key. Vectors that are null, zero, of unusual size, or hold null or
    non-finite numbers take no part. A query for which the tables find fewer than
    ``count`` vectors is compared with all of them. A vector given twice under one
    key is found once. Empty tables give an empty result.
    """
    shared_root(df.sparkSession)
    parts = shuffle_partitions(df)
    vectors, size = _valid(df, key, vector)
    vectors = vectors.checkpoint()
    asked = _valid(queries, key, vector)[0]

    def place(batches, split=None):
        for batch in blocks(batches):
            ids = batch.column(0).to_numpy()
            buckets = _buckets(np.floor(_projected(_matrix(batch.column(1), size))))
            for table in range(TABLES):
                cells = table * parts + buckets[:, table] % parts
                salts = ids % np.array([split.get(c, 1) for c in cells.tolist()]) if split else ids * 0
                yield pa.RecordBatch.from_arrays(
                    [pa.array(cells), pa.array(salts), pa.array(buckets[:, table]), *batch.columns], names=cell_names)

    cell_schema = "cell long, salt long, bucket long, id long, vector binary"
    cell_names = [x.split()[0] for x in cell_schema.split(", ")]
    # One number per cell: a bucket with many rows is dealt over several tasks.
    sizes = vectors.mapInArrow(place, cell_schema).groupBy("cell").count().collect()
    split = {r.cell: -(-r["count"] // CELL_ROWS) for r in sizes}

    def visit(batches, everything=False):
        for batch in blocks(batches):
            rows = []
            for id_, data, places in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(),
                                         _projected(_matrix(batch.column(1), size)), strict=True):
                for table in range(1 if everything else TABLES):
                    buckets = probes(places[table])
                    cells = table * parts + buckets % parts
                    for cell in range(parts) if everything else np.unique(cells).tolist():
                        visited = None if everything else buckets[cells == cell].tolist()
                        rows += [(cell, salt, visited, id_, data) for salt in range(split.get(cell, 0))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*rows), types, strict=True)] if rows else
                [pa.array([], t) for t in types], names=["cell", "salt", "buckets", "id", "vector"])

    types = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.int64(), pa.binary()]
    visit_schema = "cell long, salt long, buckets array<long>, id long, vector binary"

    def compare(held: pa.Table, visits: pa.Table) -> pa.Table:
        found = []
        if held.num_rows and visits.num_rows:
            order = np.argsort(held["bucket"].to_numpy(), kind="stable")
            buckets, ids = held["bucket"].to_numpy()[order], held["id"].to_numpy()[order]
            stored = _unit(_matrix(held["vector"], size))[order]
            wanted = _unit(_matrix(visits["vector"], size))
            for query, visited, own in zip(wanted, visits["buckets"].to_pylist(), visits["id"].to_pylist(), strict=True):
                if visited is None:
                    rows = np.arange(len(ids))
                else:
                    low, high = np.searchsorted(buckets, visited), np.searchsorted(buckets, visited, "right")
                    rows = np.concatenate([np.arange(a, b) for a, b in zip(low, high)])
                rows = rows[ids[rows] != own]
                # Row sums, unlike matrix products, give equal vectors equal scores.
                scores = (stored[rows] * query).sum(axis=1)
                _, first = np.unique(ids[rows], return_index=True)
                best = first[np.lexsort((ids[rows][first], -scores[first]))[:count]]
                found += [(own, i, s) for i, s in zip(ids[rows][best].tolist(), scores[best].tolist(), strict=True)]
        return pa.table({name: pa.array([f[i] for f in found], t) for i, (name, t) in enumerate(
            (("query_id", pa.int64()), (key, pa.int64()), ("score", pa.float64())))})

    held = vectors.mapInArrow(lambda batches: place(batches, split), cell_schema).groupBy("cell", "salt")

    def search(visits: DataFrame) -> DataFrame:
        found = held.cogroup(visits.groupBy("cell", "salt")).applyInArrow(
            compare, f"query_id long, `{key}` long, score double")
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), key)
        return (found.groupBy("query_id", key).agg(F.max("score").alias("score"))
                .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
                .select("query_id", "rank", key, "score"))

    found = search(asked.mapInArrow(visit, visit_schema)).checkpoint()
    full = found.where(F.col("rank") == count).select(F.col("query_id").alias("id"))
    short = asked.join(full, "id", "left_anti").mapInArrow(lambda batches: visit(batches, True), visit_schema)
    return found.join(full.withColumnRenamed("id", "query_id"), "query_id", "left_semi").unionByName(search(short))
