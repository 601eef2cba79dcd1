"""Pack token streams into fixed-length training sequences: concatenate and cut.

All documents form one long stream of tokens, cut every ``length`` tokens. The
first pass encodes the texts and totals the tokens of each partition; running
sums of these totals place every partition in the stream. The second pass gives
each document its place and cuts it at the sequence boundaries it crosses, so
only the last sequence needs padding.
"""

from __future__ import annotations

import base64
from array import array
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabsight.llm.arrow import add_columns, blocks, texts
from cabsight.llm.chunks import SPLIT_PATTERN, ChunkEncoder
from cabsight.session import shared_root

PIECES = ("start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


@lru_cache(maxsize=2)
def _encoder(rank_file: str) -> ChunkEncoder:
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return ChunkEncoder(lambda chunks: [array("I", encoding.encode_ordinary(c)).tobytes() for c in chunks])


def pack(df: DataFrame, rank_file: str, end_id: int, length: int = 2048, key: str = "doc_id",
         text: str = "text") -> DataFrame:
    """Cut the documents' joined tokens into sequences of ``length`` tokens.

    ``rank_file`` holds a byte-level BPE vocabulary as ranks, at the same path on
    every machine. Each row of ``df`` is one document: the ids of its whole text (a null text
    counts as empty), then ``end_id``. The result has one row per piece: the
    document's ``key``, ``start`` (its tokens before the piece), ``length``,
    ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and
    ``offset`` in the sequence. Sequences are full but for the last. An empty
    table has no pieces; repeated rows are packed as often as they occur.
    """
    shared_root(df.sparkSession)
    end = np.uint32(end_id).tobytes()

    def tokens(batch):
        return [[ids + end for ids in _encoder(rank_file)(texts(batch, text))]]

    # A partition of the checkpoint always holds the same rows in the same order, so
    # both passes agree, also where a task runs again. Its number travels with the rows:
    # whoever joins or appends the result may read several partitions in one task.
    encoded = (add_columns(df.select(F.col(key).alias("key"), F.col(text).alias("text")), "ids binary", tokens)
               .select("key", "ids", F.spark_partition_id().alias("part")).checkpoint())
    totals = dict(encoded.groupBy("part").agg(F.sum(F.length("ids") / 4).cast("long")).collect())
    parts = sorted(totals)
    begins = dict(zip(parts, accumulate((totals[p] for p in parts), initial=0)))

    def cut(batches):
        part = place = None
        for batch in blocks(batches):
            rows, pieces = [], []
            for row, (ids, number) in enumerate(zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True)):
                if number != part:
                    part, place = number, begins[number]
                total, start = len(ids) // 4, 0
                while start < total:
                    sequence, offset = divmod(place, length)
                    size = min(total - start, length - offset)
                    rows.append(row)
                    pieces.append((start, size, ids[4 * start:4 * (start + size)], total, sequence, offset))
                    start, place = start + size, place + size
            arrays = [pa.array(x, pa.binary() if i == 2 else pa.int64()) for i, x in enumerate(zip(*pieces))]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), *arrays],
                                             names=[key, *[x.split()[0] for x in PIECES.split(", ")]])

    return encoded.mapInArrow(cut, f"`{key}` {df.schema[key].dataType.simpleString()}, {PIECES}")
