"""Remove passages that an earlier document already holds.

Every window of k words is an edge of a De Bruijn graph, from its first k - 1 words
to its last. Edges that occur in an earlier document are repeated; neighbouring
repeated edges of a document compact into one path, whose first and last word are
the coordinates of the repeated span.

Documents lie in blocks of rising ids. Each block sends its distinct edges once,
spread by edge, and learns by a join which of them an earlier block holds. A
passage that a third of all documents share is thus one edge per block, not one
per document, and only repeated edges travel back.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabsight.llm.ranges import key_place, key_ranges, shuffle_partitions
from cabsight.llm.words import split_words, windows

BLOCKS_PER_PARTITION = 4


def _edges(texts: pa.Array, size: int):
    words = split_words(texts)
    edges, at = windows(words.hashes, words.counts, size)
    return words.counts, edges, at


def _join_chunks(table: pa.Table, name: str) -> pa.Array:
    column = table.column(name).combine_chunks()
    return column if isinstance(column, pa.Array) else pa.concat_arrays(column.chunks)


def _sent(size: int, parts: int):
    """Distinct edges of one block, one row per part of the edges' hash range."""
    def run(key, table):
        _, edges, _ = _edges(_join_chunks(table, "text"), size)
        edges = np.unique(edges)
        # Multiplying keeps order: sorted edges fall into consecutive parts.
        part = ((edges >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        cuts = np.searchsorted(part, np.arange(parts + 1, dtype=np.uint64))
        rows = [(p, edges[a:b].tobytes()) for p, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
        return pa.table({"part": pa.array([r[0] for r in rows], pa.int32()),
                         "block": pa.array([key[0].as_py()] * len(rows), pa.int32()),
                         "edges": pa.array([r[1] for r in rows], pa.binary())})

    return run


def _repeated(table: pa.Table) -> pa.Table:
    """For each block, those of its edges that a block with a smaller number holds."""
    sent = sorted(zip(table["block"].to_pylist(), table["edges"].to_pylist(), strict=True))
    edges = [np.frombuffer(x[1], np.uint64) for x in sent]
    everything = np.concatenate(edges)
    order = np.argsort(everything, kind="stable")  # equal edges stay in block order
    later = np.zeros(len(everything), bool)
    later[order[1:]] = everything[order[1:]] == everything[order[:-1]]
    found = [e[x] for e, x in zip(edges, np.split(later, np.cumsum([len(e) for e in edges])[:-1]), strict=True)]
    return pa.table({"block": pa.array([x[0] for x in sent], pa.int32()),
                     "edges": pa.array([x.tobytes() for x in found], pa.binary())})


def covered_words(counts: np.ndarray, at: np.ndarray, repeated: np.ndarray, size: int) -> np.ndarray:
    """Which words lie in a repeated edge. Overlapping repeated edges compact into one span."""
    steps = np.zeros(int(counts.sum()) + 1, np.int64)
    np.add.at(steps, at[repeated], 1)
    np.subtract.at(steps, at[repeated] + size, 1)
    return np.cumsum(steps[:-1]) > 0


def remove_repeats(df: DataFrame, size: int = 13, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``n_words``, ``n_removed`` and ``kept_text`` to each document.

    ``kept_text`` holds, joined by single spaces, the words that no repeated
    window covers: a window of ``size`` words is repeated if its words also stand
    in a document with a smaller ``key``, as the table was given. A null or empty
    text has no words; rows that share a key don't remove each other's words; a
    null key counts as the largest. An empty table stays empty. Columns named
    like the added ones are replaced.
    """
    parts = shuffle_partitions(df)
    added = {"n_words": T.LongType(), "n_removed": T.LongType(), "kept_text": T.StringType()}
    kept = [c for c in df.columns if c.lower() not in added]
    number = key_ranges(df, key, BLOCKS_PER_PARTITION * parts)
    place = F.coalesce(key_place(df, key), F.lit(float("inf")))
    # Both uses below read this one exchange.
    dealt = df.select(number(place).alias("_block"), F.col(key).alias("_key"), F.col(text).alias("_text"),
                      *[c for c in kept if c != text]).repartition(parts, "_block")
    given = dealt.schema.fields[3:]
    schema = T.StructType(given + [T.StructField(text, T.StringType())]
                          + [T.StructField(n, t) for n, t in added.items()])

    def sent(key_, table):
        return _sent(size, parts)(key_, table.select(["_text"]).rename_columns(["text"]))

    def remove(documents, replies):
        if not documents.num_rows:
            return pa.table({f.name: [] for f in schema}).cast(arrow_schema)
        texts = _join_chunks(documents, "_text")
        counts, edges, at = _edges(texts, size)
        keys = pc.rank(_join_chunks(documents, "_key"), "ascending", null_placement="at_end", tiebreaker="dense")
        places = keys.to_numpy().astype(np.float64)[np.repeat(np.arange(len(counts)), counts)[at]]
        known = np.concatenate([np.frombuffer(x, np.uint64) for x in replies["edges"].to_pylist()] or [edges[:0]])
        repeated = np.isin(edges, known)
        _, which = np.unique(edges, return_inverse=True)
        first = np.full(len(edges), np.inf)
        np.minimum.at(first, which, places)
        removed = covered_words(counts, at, repeated | (first[which] < places), size)
        ends = np.cumsum(counts)
        total = np.add.reduceat(np.r_[removed, False].astype(np.int64), np.r_[0, ends[:-1]]) * (counts > 0)
        words = [(value or "").encode().split() for value in texts.to_pylist()]
        left = [b" ".join(compress(w, keep.tolist())).decode() for w, keep in
                zip(words, np.split(~removed, ends[:-1]), strict=True)]
        columns = [documents[f.name] for f in given] + [texts, pa.array(counts), pa.array(total), pa.array(left)]
        return pa.Table.from_arrays(columns, names=schema.names).cast(arrow_schema)

    from pyspark.sql.pandas.types import to_arrow_schema

    arrow_schema = to_arrow_schema(schema)
    replies = (dealt.groupBy("_block").applyInArrow(sent, "part int, block int, edges binary")
               .groupBy("part").applyInArrow(_repeated, "block int, edges binary"))
    return (dealt.groupBy("_block").cogroup(replies.groupBy("block")).applyInArrow(remove, schema)
            .select(*[c for c in kept], *added))
