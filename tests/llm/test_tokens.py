import os
import random
from itertools import groupby

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from cabsight.llm import byte_pairs, packing
from cabsight.llm.chunks import SPLIT_PATTERN, chunks

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken")
TEXTS = [None, "", " ", "a", "It's 12 o'clock,  isn't it?\n\n\tYes. ", "aaaaaaaaaaaaaaaaaaaa" * 30, "漢字 и текст 😀 \x1c\x85\xa0 x",
         "same", "same", "<|endoftext|> is ordinary text"]


@pytest.fixture(scope="module")
def table(spark):
    # Other columns may be named like the added ones, in any case.
    return spark.createDataFrame([(i, t, "old") for i, t in enumerate(TEXTS)], "doc_id long, text string, Tokens string")


def test_encoding_equals_the_library_and_decodes_back(table):
    own = byte_pairs.byte_pairs(RANKS)
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=own.ranks, special_tokens={})
    rows = byte_pairs.decode(byte_pairs.encode(table, RANKS), RANKS).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        text = TEXTS[row.doc_id] or ""
        assert row.tokens == library.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()


def test_chunks_join_to_the_text_and_keep_tokens():
    random.seed(3)
    own = byte_pairs.byte_pairs(RANKS)
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=own.ranks, special_tokens={})
    texts = ["".join(random.choice("ab é \n\t '  s1.") for _ in range(random.randrange(30))) for _ in range(2000)]
    for text, ids in zip(texts, own.encode(texts), strict=True):
        assert "".join(chunks(text)) == text
        assert np.frombuffer(ids, np.int32).tolist() == library.encode_ordinary(text)


def test_empty_table_has_no_tokens(table):
    assert byte_pairs.encode(table.limit(0), RANKS).count() == 0
    assert packing.pack(table.limit(0), os.path.join(FOLDER, "byte_bpe_50k.tiktoken"), 1).count() == 0


def test_packed_pieces_rebuild_every_document(table):
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    pieces = packing.pack(table.repartition(3, "doc_id"), os.path.join(FOLDER, "byte_bpe_50k.tiktoken"), end_id=1,
                          length=16).collect()
    pieces.sort(key=lambda p: (p.doc_id, p.start))
    rebuilt = {i: [n for p in own for n in np.frombuffer(p.ids, np.uint32).tolist()]
               for i, own in groupby(pieces, lambda p: p.doc_id)}
    assert rebuilt == {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for i, t in enumerate(TEXTS)}
    pieces.sort(key=lambda p: (p.sequence_id, p.offset))
    place = 0
    for piece in pieces:
        assert (piece.sequence_id, piece.offset) == divmod(place, 16)
        assert piece.offset + piece.length <= 16
        place += piece.length


def test_pieces_keep_their_places_when_partitions_are_joined(spark, table):
    rows = table.repartition(4, "doc_id")
    packed = packing.pack(rows, os.path.join(FOLDER, "byte_bpe_50k.tiktoken"), end_id=1, length=16).drop("ids")
    places = sorted(map(tuple, packed.collect()))
    assert sorted(map(tuple, packed.coalesce(1).collect())) == places
    other = spark.range(5).selectExpr("id AS doc_id", *[f"-1L AS {c}" for c in packed.columns[1:]])
    assert sorted(map(tuple, other.union(packed).where("length > 0").collect())) == places


def test_one_endless_word(spark):
    words = ["ab" * 50_000, "x" * 501, "x" * 500]
    own = byte_pairs.byte_pairs(RANKS)
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=own.ranks, special_tokens={})
    for word, ids in zip(words, own.encode(words), strict=True):
        assert np.frombuffer(ids, np.int32).tolist() == library.encode_ordinary(word)
