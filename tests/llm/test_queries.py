"""All columns of the runnable queries, against plain Python over the smallest tables."""

import math
import os
import re
import zlib
from collections import Counter
from hashlib import sha256
from itertools import combinations

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from cabsight.llm import byte_pairs, queries
from cabsight.llm.chunks import SPLIT_PATTERN

WORD = re.compile("[^ \t-\r]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(ord("A"), ord("Z") + 1)})
SECRETS = [("assign", r"""(?ai:(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 1, 8),
           ("access", "AKIA[A-Z0-9]+", 0, 16), ("hex", "[0-9a-f]+", 0, 32)]


def digest(text):
    return sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def documents(spark, sf0001):
    rows = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()
    assert len({r.doc_id for r in rows}) == len(rows) > 0
    return {r.doc_id: r.text or "" for r in sorted(rows)}


def found(df, key="doc_id"):
    rows = {r[key]: r.asDict() for r in df.collect()}
    assert len(rows) == df.count()
    return rows


def test_tokens(spark, sf0001, documents):
    own = byte_pairs.byte_pairs(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=own.ranks, special_tokens={})
    ids = {i: library.encode_ordinary(t) for i, t in documents.items()}
    assert found(queries.token_round_trip(spark, sf0001)) == {
        i: {"doc_id": i, "n_tokens": len(ids[i]), "ids_sha256": digest(",".join(map(str, ids[i]))), "decoded_sha256": digest(t)}
        for i, t in documents.items()}


def test_secrets(spark, sf0001, documents):
    rows = found(queries.secret_spans(spark, sf0001))
    assert rows.keys() == documents.keys()
    for i, text in documents.items():
        spans = sorted((m.start(), k, f"{kind}:{m.start()}:{m.end()}") for k, (kind, pattern, group, least) in enumerate(SECRETS)
                       for m in re.finditer(pattern, text) if len(m[group]) >= least)
        row = rows[i]
        assert [row["n_assign"], row["n_access"], row["n_hex"]] == [sum(s[1] == k for s in spans) for k in range(3)]
        assert row["base_sha256"] == digest(",".join(s[2] for s in spans))
        assert [s for s in row["spans"].split(",") if s and not s.startswith("random:")] == [s[2] for s in spans]


def test_repeated_passages(spark, sf0001, documents):
    words, first = {i: WORD.findall(t) for i, t in documents.items()}, {}
    expected = {}
    for i, own in words.items():
        windows = [tuple(own[at:at + 13]) for at in range(len(own) - 12)]
        gone = {at + j for at, window in enumerate(windows) if first.setdefault(window, i) < i for j in range(13)}
        kept = " ".join(w for j, w in enumerate(own) if j not in gone)
        expected[i] = {"doc_id": i, "n_words": len(own), "n_removed": len(gone), "kept_sha256": digest(kept)}
    assert found(queries.repeated_passages(spark, sf0001)) == expected


def test_word_counts_behind_text_scores(spark, sf0001, documents):
    tokens = {i: [*WORD.findall(t.translate(LOWER)), None] for i, t in documents.items()}
    held = {i: zlib.crc32(str(i).encode()) % 10 == 0 for i in documents}
    counts = Counter(t for i, own in tokens.items() if not held[i] for t in own)
    total = counts.total()
    rows = found(queries.text_scores(spark, sf0001))
    assert rows.keys() == documents.keys()
    for i, own in tokens.items():
        row = rows[i]
        assert (row["held_out"], row["n_tokens"], row["n_known"], row["train_tokens"]) == (
            held[i], len(own), sum(counts[t] > 0 for t in own), total)
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in own)
        assert row["base_score"] == pytest.approx(base, rel=1e-9)
        assert -math.inf < row["score"] < 0


def test_edited_texts(spark, sf0001, documents):
    rows = found(queries.edited_text_likeness(spark, sf0001))
    assert rows.keys() == documents.keys()
    order = sorted(documents, reverse=True)
    for i, following in zip(order, order[1:] + order[:1]):
        text, row = documents[i], rows[i]
        cut = len(text) // 3
        edited = text[:len(text) - cut] + documents[following][:cut]
        assert (row["n_chars"], row["edited_sha256"]) == (len(text), digest(edited))
        assert 0 <= row["near_edited"] <= 1 and 0 <= row["near_next"] <= 1
        assert row["fingerprint"] != row["edited_fingerprint"] or row["near_edited"] == 1
        assert (row["near_next"] == 1) == (row["fingerprint"] == rows[following]["fingerprint"])


def test_near_copy_groups(spark, sf0001, documents):
    sets, group = {}, {i: i for i in documents}
    for i, text in documents.items():
        words = WORD.findall(text.translate(LOWER))
        sets[i] = {tuple(words[j:j + 5]) for j in range(max(len(words) - 4, min(len(words), 1)))}

    def end(i):
        while group[i] != i:
            i = group[i]
        return i

    for a, b in combinations(documents, 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= 75 * (len(sets[a]) + len(sets[b]) - common):
            low, high = sorted((end(a), end(b)))
            group[high] = low
    assert found(queries.near_copy_groups(spark, sf0001)) == {
        i: {"doc_id": i, "n_shingles": len(sets[i]), "component_id": end(i), "kept": end(i) == i} for i in documents}


def test_packed_sequences(spark, sf0001, documents):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {i: np.array([*tokenizer.encode(t, add_special_tokens=False).ids, 1], "<u4") for i, t in documents.items()}
    pieces = sorted(queries.packed_sequences(spark, sf0001).collect(), key=lambda p: (p.doc_id, p.start))
    done = dict.fromkeys(documents, 0)
    for p in pieces:
        own = ids[p.doc_id]
        assert (p.start, p.doc_tokens) == (done[p.doc_id], len(own))
        assert p.ids_crc32 == zlib.crc32(own[p.start:p.start + p.length].tobytes())
        done[p.doc_id] += p.length
    assert done == {i: len(own) for i, own in ids.items()}
    place = 0
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert (p.sequence_id, p.offset) == divmod(place, 2048) and p.offset + p.length <= 2048
        place += p.length
