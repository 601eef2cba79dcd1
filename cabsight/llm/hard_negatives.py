"""Mine hard negatives with exact integer products in a residue number system.

Vectors become whole numbers. Their products are taken modulo several small primes:
with 64 components at a time, every sum of residues stays below 2**24, where 32-bit
floats are exact, so plain matrix products do the work. Chinese remaindering then
gives the exact signed product from its remainders. Longer vectors take more primes.

Anchors and rows are dealt into tiles of bounded size, and each pair of tiles is one
group. The first pass finds an anchor's positives, the most similar rows of its label;
the second finds, for each positive, the most similar rows of other labels within a
band below the positive's own score.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabsight.llm.arrow import blocks
from cabsight.llm.ranges import shuffle_partitions
from cabsight.session import shared_root

# 64 products of residues up to 510 are below 2**24.
PRIMES = tuple(n for n in range(1021, 2, -2) if all(n % k for k in range(3, 32, 2) if k < n))
CHUNK = 64
FARTHEST = 1e140  # beyond any 32-bit float; squares of much larger components leave the range of doubles
BEYOND = np.iinfo(np.int64).max  # stands for every score that 64 bits can't hold
TILE_BYTES = 16 << 20
_ANCHORS, _ROWS = 512, 4096
_NONE = np.iinfo(np.int64).min
_LOW = 6  # digits whose value stays below 2**59


def _balanced(numbers: np.ndarray, prime: int) -> np.ndarray:
    """The remainders of smallest size, of either sign, of whole numbers below 2**50."""
    return numbers - prime * np.rint(numbers / prime)


def residue_products(a: np.ndarray, b: np.ndarray, largest: int) -> np.ndarray:
    """The exact products of the integer rows of ``a`` with those of ``b``, none beyond ``largest`` in size.

    Products that 64 bits can't hold become ``BEYOND`` or its negative.
    """
    digits, modulus = [], 1  # a product is digit 0 + prime 0 * (digit 1 + prime 1 * (digit 2 + ...))
    for prime in PRIMES:
        left, right = (_balanced(m % prime, prime).astype(np.float32) for m in (a, b))
        rest = np.zeros((len(a), len(b)))
        for i in range(0, a.shape[1], CHUNK):
            rest += left[:, i:i + CHUNK] @ right[:, i:i + CHUNK].T
        weight = 1
        for digit, earlier in zip(digits, PRIMES):
            rest -= digit * weight
            weight = weight * earlier % prime
        rest = _balanced(rest, prime)
        digits.append(_balanced(rest * pow(modulus, -1, prime), prime) if digits else rest)
        modulus *= prime
        if modulus > 2 * largest + 1:
            break
    digits = [digit.astype(np.int64) for digit in digits]
    high = np.zeros(1, np.int64)
    for digit, prime in reversed([*zip(digits, PRIMES)][_LOW:]):
        high = np.clip(high * prime + digit, -10, 10)  # from 10 on, no product fits 64 bits
    found = high
    for digit, prime in reversed([*zip(digits, PRIMES)][:_LOW]):
        found = found * prime + digit
    if len(digits) <= _LOW:
        return found
    return np.where((high != 0) & ((found > 0) != (high > 0)), np.sign(high) * BEYOND, np.maximum(found, -BEYOND))


def _best(scores: np.ndarray, allowed: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, column and score of the ``count`` highest allowed scores of each row; earlier columns win ties."""
    left, found = np.where(allowed, scores, _NONE), []
    for _ in range(min(count, scores.shape[1])):
        column = left.argmax(axis=1)
        score = left[np.arange(len(left)), column]
        rows = np.flatnonzero(score != _NONE)
        found.append((rows, column[rows], score[rows]))
        left[rows, column[rows]] = _NONE
    return tuple(map(np.concatenate, zip(*found)))


def _whole_numbers(df: DataFrame, key: str, label: str, vector: str, anchor: Column, scale: int) -> DataFrame:
    """The rows that take part, with their vectors as bytes.

    Rows of one ``kind`` have vectors of similar lengths, of 32-bit integers if it is even, else of doubles.
    """
    usable = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < FARTHEST))

    def run(batches):
        for batch in blocks(batches):
            vectors = batch.column(3)
            scaled = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
            data, kinds = [], []
            for whole in np.split(scaled, np.cumsum(vectors.value_lengths().to_numpy())[:-1]):
                wide = bool(np.abs(whole).max(initial=0) >= 1 << 31)
                data.append((whole if wide else whole.astype(np.int32)).tobytes())
                kinds.append(2 * len(whole).bit_length() + wide)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(data, pa.binary()), pa.array(kinds, pa.int32())],
                                             names=["id", "label", "anchor", "vector", "kind"])

    label_type = df.schema[label].dataType.simpleString()
    rows = df.where(usable & F.col(key).isNotNull() & F.col(label).isNotNull()).select(
        F.col(key).cast("long"), label, F.coalesce(anchor, F.lit(False)), vector)
    return rows.mapInArrow(run, f"id long, label {label_type}, anchor boolean, vector binary, kind int")


def mine(df: DataFrame, anchor: Column, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95,
         scale: int = 256, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """Hard negatives for the rows of ``df`` for which ``anchor`` is true.

    Each component x counts as floor(``scale`` * x), and a score is the exact integer
    product of two vectors; higher scores come first, ties by smaller key. For each
    anchor and each of its first ``positives`` other rows of the same label, the result
    has the first ``negatives`` rows of other labels that score between ``least`` and
    ``most`` percent of the positive: ``anchor_id``, ``positive_id``, ``rank`` from 1,
    ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows without a key, label or vector, or with null or non-finite components take no
    part, nor do those with doubles from 1e140 on. Of vectors of different lengths, the
    shorter one counts as filled up with zeros. A positive whose score 64 bits can't hold
    keeps its place among the first, but has no rows in the result.
    Rows that share a key are never each other's positives; repeated rows count each.
    An empty table gives an empty result.
    """
    shared_root(df.sparkSession)
    rows = _whole_numbers(df, key, label, vector, anchor, scale).checkpoint()
    # The checkpoint's rows keep their places, so these numbers stay the same in a retried task.
    rows = rows.withColumn("row", F.monotonically_increasing_id())
    size = F.length("vector")
    total, asked = rows.agg(F.coalesce(F.sum(size), F.lit(0)), F.coalesce(F.sum(F.when(F.col("anchor"), size)), F.lit(0))).first()
    row_tiles, anchor_tiles = max(shuffle_partitions(df), -(-total // TILE_BYTES)), max(1, -(-asked // TILE_BYTES))

    def dealt(rows: DataFrame, own: str, tiles: int, other: str, others: int) -> DataFrame:
        # Both numbers are ints on either side: Spark sends equal keys of different types to different tasks.
        return (rows.withColumn(own, F.pmod(F.xxhash64("row"), F.lit(tiles)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))).groupBy("anchor_tile", "row_tile"))

    held = dealt(rows.select("id", "label", "vector", "kind", "row"), "row_tile", row_tiles, "anchor_tile", anchor_tiles)

    def compare(anchors: DataFrame, choose: Callable, schema: str) -> DataFrame:
        def run(asked: pa.Table, stored: pa.Table) -> pa.Table:
            stored, found = _slices(stored.sort_by("id"), _ROWS), []
            for some in _slices(asked, _ANCHORS):
                left = _matrix(some)
                for rows in stored:
                    same = np.equal.outer(_labels(some), _labels(rows))
                    found.append(choose(some, rows, _products(left, _matrix(rows)), same))
            return pa.concat_tables(found) if found else empty

        empty = pa.table({n: pa.array([], t) for n, t in _FIELDS.items() if n in schema.split()})
        anchors = anchors.toDF(*anchors.columns)  # columns of their own, apart from those of the rows
        return dealt(anchors, "anchor_tile", anchor_tiles, "row_tile", row_tiles).cogroup(held).applyInArrow(run, schema)

    def nearest_of_label(asked, stored, scores, same):
        other = np.not_equal.outer(asked["id"].to_numpy(), stored["id"].to_numpy())
        row, column, score = _best(scores, same & other, positives)
        return pa.table({"row": asked["row"].take(pa.array(row)), "id": stored["id"].take(pa.array(column)),
                         "score": pa.array(score)})

    def within_bands(asked, stored, scores, same):
        known = asked["positives"].combine_chunks()
        ends, flat = np.cumsum(np.r_[0, known.value_lengths().to_numpy()]), known.flatten()
        ids, limits = flat.field("id"), flat.field("score").to_numpy()
        others, tables = np.where(same, _NONE, scores), []
        for nth in range(positives):
            here = np.flatnonzero(np.diff(ends) > nth)
            at = ends[here] + nth
            hundreds, rest = np.divmod(limits[at], 100)
            lowest, highest = least * hundreds - (-least * rest // 100), most * hundreds + most * rest // 100
            row, column, score = _best(others[here], others[here] <= highest[:, None], negatives)
            inside = score >= lowest[row]
            row, column, score = row[inside], column[inside], score[inside]
            tables.append(pa.table({
                "row": asked["row"].take(pa.array(here[row])), "anchor_id": asked["id"].take(pa.array(here[row])),
                "positive_id": ids.take(pa.array(at[row])), "negative_id": stored["id"].take(pa.array(column)),
                "positive_score": pa.array(limits[at[row]]), "negative_score": pa.array(score)}))
        return pa.concat_tables(tables)

    anchors = rows.where("anchor").select("id", "label", "vector", "kind", "row")
    order = Window.partitionBy("row").orderBy(F.desc("score"), "id")
    best = (compare(anchors, nearest_of_label, "row long, id long, score long")
            .withColumn("nth", F.row_number().over(order)).where((F.col("nth") <= positives) & (F.col("score") < int(BEYOND)))
            .groupBy("row").agg(F.collect_list(F.struct("id", "score")).alias("positives")).checkpoint())
    ranked = anchors.join(best, "row")
    found = compare(ranked, within_bands,
                    "row long, anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    order = Window.partitionBy("row", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


_FIELDS = dict.fromkeys(("row", "id", "score", "anchor_id", "positive_id", "negative_id", "positive_score",
                         "negative_score"), pa.int64())


def _slices(table: pa.Table, count: int) -> list[pa.Table]:
    """Parts of at most ``count`` rows of one kind each, in the table's order."""
    kinds = [table.filter(pc.equal(table["kind"], kind)) for kind in table["kind"].unique().to_pylist()]
    return [part.slice(i, count) for part in kinds for i in range(0, part.num_rows, count)]


def _matrix(table: pa.Table) -> np.ndarray:
    """The vectors of rows of one kind, filled up with zeros."""
    vectors = table["vector"].to_pylist()
    width = max(8, *map(len, vectors))
    numbers = np.float64 if table["kind"][0].as_py() % 2 else np.int32
    return np.frombuffer(b"".join(v.ljust(width, b"\0") for v in vectors), numbers).reshape(len(vectors), -1)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    longest = [float(np.sqrt(np.einsum("ij,ij->i", m, m, dtype=np.float64).max())) for m in (a, b)]
    return residue_products(a, b, int(longest[0] * longest[1] * (1 + 1e-9)) + 1)


def _labels(table: pa.Table) -> np.ndarray:
    return table["label"].to_numpy()
