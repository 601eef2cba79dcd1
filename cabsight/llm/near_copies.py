"""Group near-copies of documents with min-max hashing.

A document is its set of distinct word shingles. Under each random order of all
shingles, both the least and the greatest shingle of the set are kept, so that one
hash evaluation serves two samples. Documents that agree in a whole band of samples
are candidates, and a link between two of them is confirmed on their full sets.

Documents with equal sets count as one class. Only links that could join two groups
are tested: first each class with the hub it shares most bands with. Texts that have a
common passage but little else in common fill buckets without being near-copies. So,
where a bucket still holds several groups, its classes are dealt again, by their rarest
shingles: two sets as alike as asked must share one of these. There each class is tested
with ever more of its bucket, until no untested pair of groups is left in any.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabsight.llm.arrow import add_columns
from cabsight.llm.words import mix, short_texts, split_words, windows
from cabsight.session import fresh_dir

SHINGLE_WORDS = 5
SALTS = 16  # tasks that may share the numbering of one bucket
# Finds at least 99.96 % of pairs with a similarity of 0.75, and more above. Sets that share 3 of 4 shingles are the
# hardest: the least and the greatest of few shingles are far from independent. So sets of few shingles have further keys.
BANDS, ROWS = 60, 6
# Of two linked sets with no more shingles than this together, one is the other or lacks one shingle of it.
FEW_SHINGLES = 7
_ORDERS = BANDS * ROWS // 2
_FACTORS = mix(np.arange(7, 7 + _ORDERS)) | np.uint64(1)
_OFFSETS = mix(np.arange(5007, 5007 + _ORDERS))


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text as hashes, joined and sorted within a text, and their number per text.

    A text with fewer words than a shingle is one shingle; one without words has none.
    """
    words = split_words(texts, lower=True)
    hashes, at = windows(words.hashes, words.counts, SHINGLE_WORDS)
    short, short_rows = short_texts(words.hashes, words.counts, SHINGLE_WORDS)
    rows = np.r_[np.repeat(np.arange(len(texts)), words.counts)[at], short_rows]
    hashes = np.r_[hashes, short]
    order = np.lexsort((hashes, rows))
    rows, hashes = rows[order], hashes[order]
    new = np.r_[True, (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])][:len(rows)]
    return hashes[new], np.bincount(rows[new], minlength=len(texts))


def _band_keys(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One key per set and band, made of its least and greatest shingles under each order."""
    samples = np.empty((len(starts), 2 * _ORDERS), np.uint64)
    for i in range(_ORDERS):
        placed = (hashes ^ _OFFSETS[i]) * _FACTORS[i]
        placed ^= placed >> np.uint64(32)
        placed *= np.uint64(0xD6E8FEB86659FD93)
        samples[:, 2 * i] = np.minimum.reduceat(placed, starts)
        samples[:, 2 * i + 1] = np.maximum.reduceat(placed, starts)
    bands = samples.reshape(len(starts), BANDS, ROWS) * _FACTORS[:ROWS]
    return mix(bands.sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))


def _few_shingle_keys(hashes: np.ndarray, sizes: np.ndarray, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys that two linked sets of few shingles surely share, and the set that each belongs to.

    They are the identity of the set and its identity without each one of its
    shingles. ``sums`` holds the sum of each set's mixed hashes.
    """
    of = np.repeat(np.arange(len(sizes)), sizes)
    own, less = np.flatnonzero(sizes <= FEW_SHINGLES), np.flatnonzero((sizes[of] <= FEW_SHINGLES) & (sizes[of] > 3))
    return mix(np.r_[sums[own], sums[of[less]] - mix(hashes[less])]), np.r_[own, of[less]]


def _described(df: DataFrame, text: str) -> DataFrame:
    """Add the set's size, its 128-bit identity and its band keys."""
    def compute(batch):
        hashes, counts = shingle_sets(batch.column(batch.schema.get_field_index(text)))
        filled = np.flatnonzero(counts)
        starts = (np.cumsum(counts) - counts)[filled]
        identity = np.zeros((2, len(counts)), np.uint64)
        keys, rows = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        if len(filled):
            identity[0][filled] = np.add.reduceat(mix(hashes), starts)
            identity[1][filled] = np.add.reduceat(mix(hashes ^ _OFFSETS[0]), starts)
            few, of = _few_shingle_keys(hashes, counts[filled], identity[0][filled])
            keys = np.r_[_band_keys(hashes, starts).ravel(), few]
            rows = filled[np.r_[np.repeat(np.arange(len(filled)), BANDS), of]]
        keys = keys[np.argsort(rows, kind="stable")]
        ends = np.cumsum(np.r_[0, np.bincount(rows, minlength=len(counts))]).astype(np.int32)
        return [pa.array(counts.astype(np.int64)), *map(pa.array, identity.view(np.int64)),
                pa.ListArray.from_arrays(ends, keys.view(np.int64))]

    return add_columns(df, "n_shingles long, set_a long, set_b long, bands array<long>", compute).drop(text)


def _written(df: DataFrame) -> DataFrame:
    """The same rows, read back from a table in the shared folder.

    Each round thus starts from a fresh plan, which keeps the driver's memory small.
    """
    path = fresh_dir(df.sparkSession, "near-copies")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches: ``node``, ``component``."""
    edges = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    edges = _written(edges)
    labels = edges.groupBy("a").agg(F.least("a", F.min("b")).alias("component")).withColumnRenamed("a", "node")
    labels = _written(labels)
    while True:
        heard = edges.join(labels, edges.b == labels.node).groupBy("a").agg(F.min("component").alias("heard"))
        new = labels.join(heard, labels.node == heard.a).select("node", F.least("component", "heard").alias("component"),
                                                               F.col("component").alias("old"))
        # A label's own label is nearer to the end of a chain.
        onward = new.where("node != component").select(F.col("node").alias("component"), F.col("component").alias("next"))
        new = _written(new.join(onward, "component", "left")
                       .select("node", F.coalesce("next", "component").alias("component"), "old"))
        if new.where("component != old").isEmpty():
            return new.select("node", "component")
        labels = new.select("node", "component")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs whose full sets have at least ``percent`` of their union in common."""
    a, b = (sets.select(F.col("node").alias(x), F.col("shingles").alias(f"set_{x}")) for x in "ab")
    common = F.size(F.array_intersect("set_a", "set_b"))
    return (pairs.join(a, "a").join(b, "b")
            .where(100 * common >= percent * (F.size("set_a") + F.size("set_b") - common)).select(*pairs.columns))


def _regrouped(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """The rows with the component that their own one now belongs to."""
    moved = groups.select(F.col("node").alias("component"), F.col("component").alias("_next"))
    return rows.join(moved, "component", "left").withColumn("component", F.coalesce("_next", "component")).drop("_next")


def _mixed(members: DataFrame, *wanted) -> DataFrame:
    """Members of buckets that hold several components and a row of each ``wanted`` kind."""
    found = F.min("component") < F.max("component")
    for kind in wanted:
        found &= F.bool_or(kind)
    # As a table, it lets adaptive execution split the join where a bucket is large.
    mixed = _written(members.groupBy("bucket").agg(found.alias("mixed")).where("mixed").select("bucket"))
    return members.join(mixed, "bucket", "left_semi")


def _by_rare_shingles(nodes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """One row per node and shingle among its rarest, with the shingle as ``bucket``.

    Sets that share ``percent`` of their union miss at most the rest of their own
    shingles in each other, so with one more than that many they must meet. The smaller
    of the two even has the first shared shingle among fewer, and is a ``hub`` there.
    """
    rows = nodes.join(sets, "node").select(
        "node", "component", F.size("shingles").alias("n"), F.explode("shingles").alias("bucket"))
    seen = _written(rows.groupBy("bucket").agg(F.count("*").alias("seen")).where("seen > 1"))
    node = Window.partitionBy("node")
    # Shingles seen once come first in each set, though they need no bucket.
    place = F.col("n") - F.count("*").over(node) + F.row_number().over(node.orderBy("seen", "bucket"))
    return (rows.join(seen, "bucket").withColumn("rarity", place)
            .where(F.col("rarity") <= F.floor(F.col("n") * (100 - percent) / 100) + 1)
            .withColumn("hub", (100 + percent) * (F.col("rarity") - 1) <= (100 - percent) * F.col("n"))
            .select("bucket", "node", "component", "n", "rarity", "hub"))


def near_copies(df: DataFrame, percent: int = 75, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The group of near-copies of each document: one row per row of ``df``, with its

    ``key``, ``n_shingles`` (size of its set), ``component_id`` (smallest key that
    links reach, its own included) and ``kept`` (it has that key). Two documents are
    linked if their sets of five-word shingles share ``percent`` of their union. A
    document without words (or with a null text) is linked with nothing; rows that
    share a key count as one document; a row without a key is kept and has no
    component. An empty table gives an empty result.
    """
    described = _written(_described(df.select(F.col(key).alias("key"), F.col(text).alias("text")), "text"))
    filled = described.where((F.col("n_shingles") > 0) & F.col("key").isNotNull())
    classes = _written(filled.groupBy("set_a", "set_b").agg(F.min("key").alias("node"), F.first("bands").alias("bands")))
    rows = classes.select("node", F.explode("bands").alias("bucket")).distinct()
    shared = rows.groupBy("bucket").agg(F.count("*").alias("n"), F.min("node").alias("hub")).where("n > 1")
    members = _written(rows.join(_written(shared), "bucket").select("bucket", "node", "hub"))
    nodes = members.select("node").distinct()
    sets = _written(_shingles(df.join(nodes, F.col(key) == nodes.node, "left_semi"), key, text))

    votes = members.where("node != hub").groupBy("node", "hub").count()
    pairs = votes.groupBy("node").agg(F.max_by("hub", F.struct("count", -F.col("hub"))).alias("hub"))
    pairs = pairs.select(F.col("hub").alias("a"), F.col("node").alias("b"))
    merges = [_components(_confirmed(_written(pairs), sets, percent))]
    current = _regrouped(members.select("bucket", "node", F.col("node").alias("component")), merges[0])
    open_nodes = _written(_mixed(current).select("node", "component").distinct())
    salt = F.pmod(F.hash("node"), F.lit(SALTS))
    place = SALTS * F.row_number().over(Window.partitionBy("bucket", salt).orderBy(F.desc("hub"), "node")) + salt
    left = _written(_by_rare_shingles(open_nodes, sets, percent))
    left = _written(_written(_mixed(left, F.col("hub"))).withColumn("place", place))
    # If the bucket's shingle is the first that two sets share, they share no more than what follows it.
    common = 1 + F.least(F.col("n") - F.col("rarity"), F.col("n_a") - F.col("rarity_a"))
    alike = (100 + percent) * common >= percent * (F.col("n") + F.col("n_a"))
    tested, hubs = 0, 8 * SALTS
    while not left.isEmpty():
        first = left.where(F.col("hub") & F.col("place").between(tested + 1, hubs)).select(
            "bucket", F.col("node").alias("a"), F.col("component").alias("of_a"), F.col("place").alias("at"),
            F.col("n").alias("n_a"), F.col("rarity").alias("rarity_a"))
        pairs = (left.join(first, "bucket").where("(place > at or not hub) and component != of_a").where(alike)
                 .select("a", F.col("node").alias("b"), "of_a", F.col("component").alias("of_b")).distinct())
        found = _written(_confirmed(_written(pairs), sets, percent))
        if not found.isEmpty():
            merges.append(_components(found.select(F.col("of_a").alias("a"), F.col("of_b").alias("b"))))
            left = _regrouped(left, merges[-1])
        left = _written(_mixed(left, F.col("hub") & (F.col("place") > hubs)))
        tested, hubs = hubs, 8 * hubs

    named = classes.select("set_a", "set_b", F.col("node").alias("component"))
    for groups in merges:
        named = _regrouped(named, groups)
    named = _written(named)
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("key"))
    return (described.drop("bands").join(named, ["set_a", "set_b"], "left")
            .select(F.col("key").alias(key), "n_shingles",
                    F.when(F.col("key").isNotNull(), component).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(key) == F.col("component_id"), F.lit(True))))


def _shingles(df: DataFrame, key: str, text: str) -> DataFrame:
    def compute(batch):
        hashes, counts = shingle_sets(batch.column(1))
        return [pa.ListArray.from_arrays(np.cumsum(np.r_[0, counts]).astype(np.int32), hashes.view(np.int64))]

    rows = df.select(F.col(key).alias("node"), F.col(text).alias("text"))
    return add_columns(rows, "shingles array<long>", compute).drop("text")
