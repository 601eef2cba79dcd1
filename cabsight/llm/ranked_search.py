"""Rank all documents for each of a set of search texts with document FP-trees.

Each document is reduced to the search texts' terms that it holds, rarest first.
Documents that begin with the same terms share a path of a prefix tree, so a node's
subtree is a run of the sorted documents. A node knows the greatest count of its term
and the smallest length norm below it, which bound every score in its subtree; a header
table leads from a term to its nodes.

A search branches on the rarest of its terms that a document holds. It descends into
the most promising subtree first, and skips subtrees and whole branches that can't
reach the worst of the best documents found so far. Each task keeps the best documents
of its own trees; a window over these few rows ranks them.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from cabsight.llm.arrow import blocks
from cabsight.llm.words import SYMBOLS, split_words
from cabsight.session import shared_root

TERMS_AT_ONCE = 500_000
TREE_ENTRIES = 2_000_000
_FIRST_SUBTREES = 32


def _gain(times: np.ndarray, norm: np.ndarray) -> np.ndarray:
    """What one unit of a term's weight earns; it rises with the count and falls with the norm."""
    return 1_000_000_000 * times // (1000 * times + 8 * norm)


def term_weight(documents: int, holding: int) -> int:
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def _spread(begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The indices of several ranges, joined."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(begins - ends + sizes, sizes)


class Tree:
    """A prefix tree over documents, each given as rising term numbers with counts.

    ``sizes`` holds the number of terms of each document, at least one; ``terms`` and
    ``times`` those of all documents, joined; ``norms`` the documents' length norms.
    """

    def __init__(self, sizes: np.ndarray, terms: np.ndarray, times: np.ndarray, norms: np.ndarray):
        ends = np.cumsum(sizes)
        data = terms.astype(">u4").tobytes()
        paths = [data[4 * (e - s):4 * e] for s, e in zip(sizes.tolist(), ends.tolist(), strict=True)]
        self.place = np.array(sorted(range(len(paths)), key=paths.__getitem__), np.int64)
        self.sizes, self.norms = sizes[self.place], norms[self.place]
        entries = _spread((ends - sizes)[self.place], self.sizes)
        self.terms, self.times = terms[entries], times[entries]
        self.begins = np.cumsum(self.sizes) - self.sizes

        document = np.repeat(np.arange(len(sizes)), self.sizes)
        depth = np.arange(len(entries)) - self.begins[document]
        # A document shares its path with the one before it up to the first other term.
        before = np.maximum(document - 1, 0)
        above = np.minimum(self.begins[before] + depth, len(entries) - 1)
        shared = (document > 0) & (depth < self.sizes[before]) & (self.terms[above] == self.terms)
        common = np.minimum.reduceat(np.where(shared, len(entries), depth), self.begins)
        # Level by level, a node is a run of entries.
        order = np.argsort(depth, kind="stable")
        first = np.flatnonzero(depth[order] >= common[document[order]])
        most, least = np.maximum.reduceat(self.times[order], first), np.minimum.reduceat(self.norms[document[order]], first)
        node_terms = self.terms[order[first]]
        header = np.argsort(node_terms, kind="stable")
        self.node_terms, self.most, self.least = node_terms[header], most[header], least[header]
        self.first = document[order[first]][header]
        self.count = np.diff(first, append=len(entries))[header]
        # Nodes of nearly equal norms share what commoner terms can add.
        _, self.kind = np.unique((4 * np.log2(self.least)).astype(np.int64), return_inverse=True)
        self.kind_norms = np.full(self.kind.max() + 1, norms.max())
        np.minimum.at(self.kind_norms, self.kind, self.least)

    def search(self, terms: np.ndarray, weights: np.ndarray, count: int, enough: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """Scores and places of the ``count`` best documents that score ``enough`` or more.

        ``terms`` rise. Of equal scores, the document given earlier comes first.
        """
        low, high = np.searchsorted(self.node_terms, terms), np.searchsorted(self.node_terms, terms, "right")
        held = low < high
        terms, weights, low, high = terms[held], weights[held], low[held], high[held]
        most = np.array([self.most[a:b].max() for a, b in zip(low, high, strict=True)], np.int64)
        rest = np.zeros((len(self.kind_norms), len(terms) + 1), np.int64)
        rest[:, :-1] = np.cumsum((weights * _gain(most, self.kind_norms[:, None]))[:, ::-1], axis=1)[:, ::-1]
        scores, places = np.empty(0, np.int64), np.empty(0, np.int64)
        seen = np.zeros(len(self.sizes), bool)
        for i, (a, b) in enumerate(zip(low.tolist(), high.tolist(), strict=True)):
            if rest[0, i] < enough:
                break
            # The term's own share, then the most that commoner terms can add.
            bounds = weights[i] * _gain(self.most[a:b], self.least[a:b]) + rest[self.kind[a:b], i + 1]
            nodes = np.flatnonzero(bounds >= enough)
            nodes = nodes[np.argsort(-bounds[nodes], kind="stable")]
            done, size = 0, _FIRST_SUBTREES
            while done < len(nodes) and bounds[nodes[done]] >= enough:
                chosen = a + nodes[done:done + size]
                done, size = done + size, 4 * size
                documents = _spread(self.first[chosen], self.count[chosen])
                documents = documents[~seen[documents]]
                if not len(documents):
                    continue
                seen[documents] = True
                scores = np.concatenate([scores, self._scores(documents, terms, weights)])
                places = np.concatenate([places, self.place[documents]])
                best = np.lexsort((places, -scores))[:count]
                best = best[scores[best] >= enough]
                scores, places = scores[best], places[best]
                if len(scores) == count:
                    enough = int(scores[-1])
        return scores, places

    def _scores(self, documents: np.ndarray, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        sizes = self.sizes[documents]
        entries = _spread(self.begins[documents], sizes)
        found = np.minimum(np.searchsorted(terms, self.terms[entries]), len(terms) - 1)
        weight = np.where(terms[found] == self.terms[entries], weights[found], 0)
        earned = weight * _gain(self.times[entries], np.repeat(self.norms[documents], sizes))
        return np.add.reduceat(earned, np.cumsum(sizes) - sizes)


class Searches(NamedTuple):
    """Search texts as term numbers; terms are numbered by rarity."""

    number: np.ndarray  # of each term of the vocabulary
    terms: list[np.ndarray]
    weights: list[np.ndarray]


def _item_terms(items: DataFrame, key: str, text: str) -> DataFrame:
    """One row per distinct search text and term, as a hash."""
    def run(batches):
        for batch in blocks(batches):
            words = split_words(batch.column(1), lower=True, separators=SYMBOLS)
            rows = np.repeat(np.arange(batch.num_rows), words.counts)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), pa.array(words.hashes.view(np.int64))],
                                             names=["item", "term"])

    kind = items.schema[key].dataType.simpleString()
    return items.select(key, text).mapInArrow(run, f"item {kind}, term long").distinct()


def _vectors(df: DataFrame, key: str, text: str, vocabulary: np.ndarray) -> DataFrame:
    """Each document's number of terms, and which of the vocabulary it holds how often."""
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches):
        known = shared.value
        for batch in blocks(batches):
            words = split_words(batch.column(1), lower=True, separators=SYMBOLS)
            at = np.minimum(np.searchsorted(known, words.hashes), len(known) - 1)
            rows = np.repeat(np.arange(batch.num_rows), words.counts)
            held = known[at] == words.hashes
            found, times = np.unique(rows[held] * len(known) + at[held], return_counts=True)
            ends = np.searchsorted(found, np.arange(batch.num_rows + 1) * len(known)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(ends, pa.array(x.astype(np.int32))) for x in (found % len(known), times)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words.counts), *lists],
                                             names=["key", "size", "terms", "times"])

    kind = df.schema[key].dataType.simpleString()
    return df.select(key, text).mapInArrow(run, f"key {kind}, size long, terms array<int>, times array<int>")


def _statistics(vectors: DataFrame, terms: int) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all their terms, and documents that hold each term of the vocabulary."""
    def run(batches):
        totals = np.zeros(terms + 2, np.int64)
        for batch in batches:
            size = batch.column("size").to_numpy()
            totals[:terms] += np.bincount(batch.column("terms").flatten().to_numpy(), minlength=terms)
            totals[terms:] += (size > 0).sum(), size.sum()
        held = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(totals[held])], names=["term", "n"])

    found = np.zeros(terms + 2, np.int64)
    for term, n in vectors.select("size", "terms").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        found[term] = n
    return int(found[terms]), int(found[terms + 1]), found[:terms]


def _trees(batches, number: np.ndarray, documents: int, terms: int):
    """The keys and the tree of one bounded block of documents after another."""
    held, entries = [], 0

    def build():
        table = pa.Table.from_batches(held).combine_chunks()
        # In order of the keys, so that the earlier of two equal documents comes first.
        table = table.take(pc.sort_indices(table["key"])).combine_chunks().to_batches()[0]
        sizes = pc.list_value_length(table.column("terms")).to_numpy().astype(np.int64)
        rank, times = number[table.column("terms").flatten().to_numpy()], table.column("times").flatten().to_numpy()
        order = np.lexsort((rank, np.repeat(np.arange(len(sizes)), sizes)))
        norms = 10 + 90 * table.column("size").to_numpy() * documents // terms
        return table.column("key"), Tree(sizes, rank[order], times[order].astype(np.int64), norms)

    for batch in batches:
        batch = batch.filter(pc.greater(pc.list_value_length(batch.column("terms")), 0))
        if batch.num_rows:
            held.append(batch)
            entries += len(batch.column("terms").flatten())
        if entries >= TREE_ENTRIES:
            yield build()
            held, entries = [], 0
    if held:
        yield build()


def search(df: DataFrame, items: DataFrame, count: int = 10, key: str = "doc_id", text: str = "text",
           item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """The ``count`` documents of ``df`` that best match each text of ``items``.

    Returns ``item_key``, ``rank`` from 1, ``key`` and ``score``, highest first and, of
    equal scores, smaller keys first. Terms are runs of letters, digits and characters
    beyond ASCII, with A to Z in lower case. A rare term weighs more, and a count earns
    less the longer the document is against the average. Terms count as equal if their
    64-bit hashes are.

    A null text has no terms, and a document or search text without a common term
    no result. Repeated documents are ranked each; search texts that share a key are one
    search for all their terms. Search texts are taken in passes over the documents with
    about ``TERMS_AT_ONCE`` terms each, so that what the driver and the tasks hold of
    them is bounded. Empty tables give an empty result.
    """
    spark = df.sparkSession
    shared_root(spark)
    wanted = _item_terms(items, item_key, item_text).checkpoint()
    passes = -(-wanted.count() // TERMS_AT_ONCE) or 1
    found = [_one_pass(df, wanted.where(F.pmod(F.xxhash64("item"), F.lit(passes)) == i), count, key, text)
             for i in range(passes)]
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("key"))
    return (result.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
            .select(F.col("item").alias(item_key), "rank", F.col("key").alias(key), "score"))


def _one_pass(df: DataFrame, wanted: DataFrame, count: int, key: str, text: str) -> DataFrame:
    """The best documents of each task for each search text."""
    rows = wanted.groupBy("item").agg(F.sort_array(F.collect_set("term")).alias("terms")).toArrow().combine_chunks()
    ids = rows["item"].combine_chunks()
    ids = ids if isinstance(ids, pa.Array) else pa.array([], ids.type)
    hashes = [np.array(x, np.int64).view(np.uint64) for x in rows["terms"].to_pylist()]
    vocabulary = np.unique(np.concatenate([*hashes, np.zeros(1, np.uint64)]))
    vectors = _vectors(df, key, text, vocabulary).checkpoint()
    documents, total, holding = _statistics(vectors, len(vocabulary))

    number = np.empty(len(vocabulary), np.int64)
    number[np.argsort(holding, kind="stable")] = np.arange(len(vocabulary))
    weight = np.array([term_weight(documents, n) for n in holding.tolist()], np.int64)
    terms = [np.searchsorted(vocabulary, x) for x in hashes]
    terms = [x[np.argsort(number[x])] for x in terms]
    searches = df.sparkSession.sparkContext.broadcast(
        Searches(number, [number[x] for x in terms], [weight[x] for x in terms]))
    key_type = to_arrow_type(df.schema[key].dataType)

    def run(batches):
        number, terms, weights = searches.value
        best = [[] for _ in terms]
        for keys, tree in _trees(batches, number, documents, total):
            for i, known in enumerate(best):
                enough = known[-1][0] if len(known) == count else 1
                scores, places = tree.search(terms[i], weights[i], count, enough)
                if len(scores):
                    known += zip(scores.tolist(), keys.take(pa.array(places)).to_pylist(), strict=True)
                    known.sort(key=lambda x: (-x[0], x[1] is None, x[1]))
                    del known[count:]
        item = np.repeat(np.arange(len(best)), [len(x) for x in best])
        scores, keys = zip(*[x for known in best for x in known], strict=True) if len(item) else ((), ())
        yield pa.RecordBatch.from_arrays([ids.take(pa.array(item)), pa.array(keys, key_type), pa.array(scores, pa.int64())],
                                         names=["item", "key", "score"])

    schema = f"item {wanted.schema['item'].dataType.simpleString()}, key {df.schema[key].dataType.simpleString()}, score long"
    return vectors.mapInArrow(run, schema)
