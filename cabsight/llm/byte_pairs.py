"""Byte-level BPE encoding and decoding with recursive DuckDB queries.

Spark splits the documents over tasks; inside a task, DuckDB holds the merge
table. Encoding keeps one row per token position of each distinct word and, per
step, joins neighbouring tokens with the merge table and contracts the leftmost
pair of minimum rank in each word, until no word has a pair left. Decoding joins
token rows with the vocabulary and aggregates their bytes in order.
"""

from __future__ import annotations

import base64
from functools import cached_property, lru_cache

import duckdb
import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame

from cabsight.llm.arrow import add_columns, texts
from cabsight.llm.chunks import SPLIT_PATTERN, ChunkEncoder

WORDS_PER_QUERY = 20_000
LONGEST_WORD = 500

# A merge packs rank (18 bits), place (35 bits) and length (10 bits) into one
# integer, so that a minimum finds the leftmost pair of least rank.
CONTRACT = """
with recursive state(step, word, place, stop, id) as (
    select 0::int, word, place, place + 1, id from starts
    union all
    select step + 1, s.word, place,
           case when place = spot then spot + len else stop end,
           case when place = spot then merged else id end
    from state s
    join (select word, min(merge | (place << 10)) best, (best >> 45)::int merged,
                 (best >> 10) & 34359738367 spot, best & 1023 len
          from (select a.word, a.place, a.id::bigint << 32 | b.id pair
                from state a join state b on b.word = a.word and b.place = a.stop)
          join merges using (pair)
          group by word) using (word)
    where place <= spot or place >= spot + len
)
select list(id order by place) ids
from state join (select word, max(step) step from state group by word) using (word, step)
group by word order by word
"""

DECODE = """
select row, unhex(string_agg(hex, '')) bytes
from (select row, place, hex from tokens join vocabulary using (id) order by row, place)
group by row
"""


class BytePairs:
    """Merge table and vocabulary of one rank file, in a DuckDB of this process."""

    def __init__(self, rank_file: str, pattern: str = SPLIT_PATTERN):
        with open(rank_file, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.words = regex.compile(pattern)
        self.bytes = np.array([self.ranks[bytes([i])] for i in range(256)], np.int32)
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "400MB"})
        merges = [(self.ranks[t[:i]] << 32 | self.ranks[t[i:]], rank << 45 | len(t))
                  for t, rank in self.ranks.items() for i in range(1, len(t))
                  if t[:i] in self.ranks and t[i:] in self.ranks]
        self._table("merges", pair=[m[0] for m in merges], merge=[m[1] for m in merges])
        self._table("vocabulary", id=list(self.ranks.values()), hex=[t.hex() for t in self.ranks])
        self.encode = ChunkEncoder(self._encode_chunks)

    @cached_property
    def library(self) -> tiktoken.Encoding:
        """The vocabulary in the library's encoder, built only once an endless word turns up."""
        return tiktoken.Encoding("ranks", pat_str=r"(?s).+", mergeable_ranks=self.ranks, special_tokens={})

    def _table(self, name: str, **columns) -> None:
        self.db.register("given", pa.table(columns))
        self.db.execute(f"create table {name} as from given")
        self.db.unregister("given")

    def _query(self, sql: str, **tables) -> pa.Table:
        for name, table in tables.items():
            self.db.register(name, table)
        result = self.db.sql(sql).to_arrow_table()
        for name in tables:
            self.db.unregister(name)
        return result

    def _encode_chunks(self, chunks: list[str]) -> list[bytes]:
        cut = [self.words.findall(chunk) for chunk in chunks]
        ids = {}
        for word in {word for words in cut for word in words}:
            known = self.ranks.get(word.encode())
            ids[word] = None if known is None else np.int32(known).tobytes()
        split = [word for word, known in ids.items() if known is None]
        # The query takes a step per merge and rereads the word in each. A word of thousands
        # of letters would take hours, so the library's own merge loop encodes it.
        ids.update((word, np.array(self.library.encode_ordinary(word), np.int32).tobytes())
                   for word in split if len(word) > LONGEST_WORD)
        split = [word for word in split if len(word) <= LONGEST_WORD]
        for i in range(0, len(split), WORDS_PER_QUERY):
            part = split[i:i + WORDS_PER_QUERY]
            ids.update(zip(part, self.merged(part), strict=True))
        return [b"".join([ids[word] for word in words]) for words in cut]

    def merged(self, words: list[str]) -> list[bytes]:
        """Token ids of each word after all its merges, as bytes of int32."""
        encoded = [word.encode() for word in words]
        lengths = [len(word) for word in encoded]
        data = np.frombuffer(b"".join(encoded), np.uint8)
        starts = pa.table({"word": np.repeat(np.arange(len(words), dtype=np.int32), lengths),
                           "place": np.arange(len(data)), "id": self.bytes[data]})
        lists = self._query(CONTRACT, starts=starts)["ids"].combine_chunks()
        ids, ends = lists.flatten().to_numpy().astype(np.int32), np.cumsum(lists.value_lengths().to_numpy())
        return [x.tobytes() for x in np.split(ids, ends[:-1])]

    def decode(self, ids: pa.ListArray) -> list[bytes]:
        """The bytes that each list of token ids stands for; a null list gives none."""
        lengths = ids.value_lengths().fill_null(0).to_numpy()
        flat = ids.flatten()
        tokens = pa.table({"row": np.repeat(np.arange(len(ids)), lengths), "place": np.arange(len(flat)), "id": flat})
        found = self._query(DECODE, tokens=tokens)
        result = [b""] * len(ids)
        for row, data in zip(found["row"].to_pylist(), found["bytes"].to_pylist(), strict=True):
            result[row] = data
        return result


@lru_cache(maxsize=2)
def byte_pairs(rank_file: str) -> BytePairs:
    """The rank file's tables, built once per Python process."""
    return BytePairs(rank_file)


def encode(df: DataFrame, rank_file: str, text: str = "text", tokens: str = "tokens") -> DataFrame:
    """Add ``tokens``, the token ids of each whole text (array of int).

    ``rank_file`` lists base64 tokens with their ranks and lies at the same path
    on every machine. Text is encoded without special tokens; a null or empty
    text has no tokens. Repeated rows each get their tokens, an empty table stays
    empty, and an existing column named ``tokens`` is replaced.
    """
    def compute(batch):
        ids = byte_pairs(rank_file).encode(texts(batch, text))
        ends = np.cumsum([0, *[len(x) // 4 for x in ids]]).astype(np.int32)
        return [pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(ids), np.int32))]

    return add_columns(df, f"`{tokens}` array<int>", compute)


def decode(df: DataFrame, rank_file: str, tokens: str = "tokens", decoded: str = "decoded") -> DataFrame:
    """Add ``decoded``, the bytes that the ids in ``tokens`` stand for.

    A null or empty list decodes to no bytes. Ids outside the vocabulary are
    not allowed in a list and stand for nothing.
    """
    def compute(batch):
        return [byte_pairs(rank_file).decode(batch.column(batch.schema.get_field_index(tokens)))]

    return add_columns(df, f"`{decoded}` binary", compute)
