"""Repeated passages and near-copies, against brute force over all documents."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cabsight.llm import near_copies, repeats

SCHEMA = "doc_id long, text string, bucket int"


def _texts():
    random.seed(5)
    words = ["the", "The", "a", "of", "to", "é", "x,", "und", "cab", "ride"]
    new = lambda n: " ".join(random.choice(words) + random.choice(["", "1", "2", "3"]) for _ in range(n))
    passage, base = new(20), new(60).split()
    texts = [None, "", " \n ", "one two", "one two", "One  two", new(40), passage]
    texts += [new(15) + "\n" + passage + " " + new(5) for _ in range(4)]
    for i in range(12):
        edited = base.copy()
        for at in random.sample(range(60), i % 4):
            edited[at] = f"edit{i}"
        texts.append(" ".join(edited))
    # One passage with more or less text of its own behind it: some are near-copies, most just miss.
    texts += [passage + " " + passage + f" own{i}" * (i % 9) for i in range(27)]
    return texts


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(_texts()))


def test_repeated_windows_equal_brute_force(spark, texts):
    size, first = 4, {}
    words = {i: (t or "").split() for i, t in texts.items()}
    for i, own in words.items():
        for at in range(len(own) - size + 1):
            first.setdefault(tuple(own[at:at + size]), i)
    table = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], SCHEMA)
    rows = {r.doc_id: r for r in repeats.remove_repeats(table, size).collect()}
    assert rows.keys() == texts.keys()
    for i, own in words.items():
        gone = {at + j for at in range(len(own) - size + 1) if first[tuple(own[at:at + size])] < i for j in range(size)}
        assert rows[i].n_words == len(own) and rows[i].n_removed == len(gone)
        assert rows[i].kept_text == " ".join(w for j, w in enumerate(own) if j not in gone)
        assert rows[i].text == texts[i] and rows[i].bucket == 1


@pytest.mark.parametrize("kind, ids", [("long", (2**60 + 1, 2**60 + 2)), ("long", (-2**60 - 2, -2**60 - 1)),
                                       ("string", ("document 1", "document 2"))])
def test_the_later_of_two_neighbouring_ids_loses_the_passage(spark, kind, ids):
    table = spark.createDataFrame([(i, "a b c d e f") for i in ids], f"doc_id {kind}, text string")
    assert {r.doc_id: r.n_removed for r in repeats.remove_repeats(table, 3).collect()} == dict(zip(ids, (0, 6)))


def test_near_copies_equal_brute_force(spark, texts):
    sets = {}
    for i, text in texts.items():
        words = (text or "").lower().split()
        sets[i] = {tuple(words[j:j + 5]) for j in range(len(words) - 4)} or ({tuple(words)} if words else set())
    group = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    table = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], SCHEMA)
    rows = near_copies.near_copies(table).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in texts}


def test_short_near_copies_share_a_band():
    missed, pairs, rounds = 0, 10_000, 5
    for k in range(rounds):
        whole = [" ".join(f"w{k}x{i}x{j}" for j in range(8)) for i in range(pairs)]
        hashes, counts = near_copies.shingle_sets(pa.array(whole + [text.rpartition(" ")[0] for text in whole]))
        assert set(counts[:pairs]) == {4} and set(counts[pairs:]) == {3}
        keys = near_copies._band_keys(hashes, np.cumsum(counts) - counts)
        missed += int((keys[:pairs] != keys[pairs:]).all(axis=1).sum())
    assert missed <= 0.0004 * pairs * rounds


def test_linked_texts_of_few_words_always_meet(spark):
    def words(i, n):
        return " ".join(f"w{i}x{j}" for j in range(n))

    # Texts of 8 to 11 words have 4 to 7 shingles; without the last word, one less.
    rows = [(i, words(i, n)) for i, n in enumerate([8, 9, 10, 11] * 500)]
    table = spark.createDataFrame(rows + [(i + 10_000, t.rpartition(" ")[0]) for i, t in rows], "doc_id long, text string")
    few = near_copies._described(table, "text").selectExpr("doc_id % 10000 AS pair", f"slice(bands, {near_copies.BANDS + 1}, 8) AS few")
    met = few.groupBy("pair").agg(F.min("few").alias("a"), F.max("few").alias("b")).where("arrays_overlap(a, b)")
    assert met.count() == len(rows)


def test_odd_and_empty_tables(spark):
    table = spark.createDataFrame([(1, "a b c d e f", 1)] * 3 + [(None, "a b c d e f", 2), (None, None, None)], SCHEMA)
    rows = near_copies.near_copies(table).collect()
    assert sorted((r.doc_id or 0, r.component_id, r.kept) for r in rows if r.doc_id) == [(1, 1, True)] * 3
    assert [(r.component_id, r.kept) for r in rows if r.doc_id is None] == [(None, True)] * 2
    # Rows of one id leave each other alone; a missing id counts as the largest.
    removed = [(r.doc_id, r.n_removed) for r in repeats.remove_repeats(table, 3).collect()]
    assert sorted(removed, key=str) == sorted([(1, 0)] * 3 + [(None, 6), (None, 0)], key=str)
    assert near_copies.near_copies(table.limit(0)).count() == 0
    assert repeats.remove_repeats(table.limit(0)).count() == 0
