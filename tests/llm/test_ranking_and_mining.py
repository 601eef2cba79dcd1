"""Ranked search, hard negatives and toxicity scores, against plain versions of the same rules."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cabsight.llm import hard_negatives, ranked_search, toxicity

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
A_TO_Z = {c: c + 32 for c in range(65, 91)}


def _terms(text):
    return Counter(TERM.findall((text or "").translate(A_TO_Z)))


def _ranked(documents, items, count):
    terms = [(key, _terms(text)) for key, text in documents]
    n, total = sum(bool(t) for _, t in terms), sum(sum(t.values()) for _, t in terms)
    holding = Counter(term for _, t in terms for term in t)
    found = []
    for item, text in items.items():
        scored = []
        for key, held in terms:
            norm = 10 + 90 * sum(held.values()) * n // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1)))
                        * (10**9 * held[t] // (1000 * held[t] + 8 * norm)) for t in _terms(text) if t in held)
            scored += [(-score, key)] if score > 0 else []
        found += [(item, i + 1, key, -score) for i, (score, key) in enumerate(sorted(scored)[:count])]
    return sorted(found)


def _texts():
    random.seed(3)
    words = [f"w{i}" for i in range(60)] + ["Ärger", "ärger", "x-1", "THE", "the"]
    weights = [1 / (i + 1) for i in range(len(words))]
    texts = [" ".join(random.choices(words, weights, k=random.choice((1, 5, 30, 200)))) for _ in range(300)]
    return texts + [None, "", "...", texts[5], texts[5], "w7 " * 50_000]


@pytest.mark.parametrize("entries", [ranked_search.TREE_ENTRIES, 100])
def test_ranked_search_equals_scoring_every_document(spark, monkeypatch, entries):
    monkeypatch.setattr(ranked_search, "TREE_ENTRIES", entries)
    documents = [(i * 2**53 - 7, text) for i, text in enumerate(_texts())]
    items = {1: "w1 w40 w59 The", 2: "w3, w3 ärger", 3: "nowhere", 4: None, 5: "w7", 6: " ".join(f"w{i}" for i in range(60))}
    table = spark.createDataFrame(documents, "doc_id long, text string").withColumn("item", F.lit("extra")).repartition(3)
    asked = spark.createDataFrame(list(items.items()), "item_id int, text string")
    found = ranked_search.search(table, asked.union(asked.where("item_id = 1")), count=7)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == _ranked(documents, items, 7)
    if entries > 100:
        assert ranked_search.search(table.limit(0), asked).count() == 0
        assert ranked_search.search(table, asked.limit(0)).count() == 0


def test_ranked_search_in_several_passes(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "TERMS_AT_ONCE", 4)
    documents = [(f"d{i}", text) for i, text in enumerate(_texts()[:50])]
    items = {"a": "w1 w2 w3", "b": "w4 w2", "c": "w9 w0 w5"}
    found = ranked_search.search(spark.createDataFrame(documents, "doc_id string, text string"),
                                 spark.createDataFrame(list(items.items()), "item_id string, text string"), count=5)
    assert sorted(map(tuple, found.collect())) == _ranked(documents, items, 5)


def test_residue_products_are_exact():
    random = np.random.default_rng(2)
    for size, largest in ((3, 5), (64, 300), (200, 2**20)):
        a, b = (random.integers(-largest, largest, (n, size), endpoint=True) for n in (5, 9))
        bound = int(max((x * x).sum(axis=1).max() for x in (a, b)))
        assert (hard_negatives.residue_products(a, b, bound) == a @ b.T).all()


def test_residue_products_at_the_edge_of_64_bits():
    most, exact = 2**63 - 1, [2**63 - 2, 2 - 2**63, 2**63 - 1, 2**63, -2**63, 3 * 2**62, 2**90, -2**90, 0, 7]
    # A product x is made of its upper and lower parts: (x >> 40) * 2**40 + (x % 2**40) * 1
    b = np.array([[x >> 40, x % 2**40] for x in exact], np.float64)
    found = hard_negatives.residue_products(np.array([[2.0**40, 1.0]]), b, 2**92)
    assert found.tolist() == [[max(-most, min(most, x)) for x in exact]]


def _mined(rows, positives, negatives):
    """Plain version of the mining rules over (key, vector, label), for scores of 64 bits."""
    whole = [(k, [math.floor(float(x) * 256) for x in v], y) for k, v, y in rows]
    found = []
    for key, vector, label in whole:
        if key % 4:
            continue
        scored = sorted((-sum(map(int.__mul__, vector, v)), k, y) for k, v, y in whole if k != key)
        for score, positive, _ in [x for x in scored if x[2] == label][:positives]:
            if abs(score) >= 2**63 - 1:
                continue
            band = [(k, -s) for s, k, y in scored if y != label and 50 * -score <= 100 * -s <= 95 * -score]
            found += [(key, positive, i + 1, k, -score, s) for i, (k, s) in enumerate(band[:negatives])]
    return sorted(found)


@pytest.mark.parametrize("tile", [hard_negatives.TILE_BYTES, 400])
def test_hard_negatives_equal_comparing_all_rows(spark, monkeypatch, tile):
    monkeypatch.setattr(hard_negatives, "TILE_BYTES", tile)
    random = np.random.default_rng(5)
    rows = [(i, random.normal(size=6).round(1).tolist(), int(random.integers(3))) for i in range(120)]
    rows += [(200 + i, rows[8][1], i % 3) for i in range(12)] + [(300, [0.0] * 6, 1), (304, [0.0] * 6, 0)]
    rows += [(412, [1.0], 1), (420, [1e30] * 6, 1), (424, [], 1)]
    odd = [(400, None, 1), (404, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1), (408, [float("nan")] * 6, 1),
           (416, [1.0] * 6, None)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int").withColumn("row", F.lit(0))
    found = hard_negatives.mine(table, F.col("vec_id") % 4 == 0, positives=4, negatives=2)
    rounded = [(k, np.array(v, np.float32), y) for k, v, y in rows]
    assert sorted(map(tuple, found.collect())) == _mined(rounded, 4, 2)
    assert hard_negatives.mine(table.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize("kind", ["float", "double"])
def test_hard_negatives_of_vectors_of_any_length(spark, kind):
    random = np.random.default_rng(6)
    rows = [(i, (random.normal(size=5 + i % 3) * 10.0 ** (2 * (i % 5))).astype(np.float32).tolist(), int(random.integers(3)))
            for i in range(150)]
    table = spark.createDataFrame(rows, f"vec_id long, embedding array<{kind}>, label int")
    found = sorted(map(tuple, hard_negatives.mine(table, F.col("vec_id") % 4 == 0).collect()))
    assert found == _mined(rows, 5, 3) and max(r[4] for r in found) > 2**50


def test_hard_negatives_come_from_the_rows_of_all_tasks(spark):
    random = np.random.default_rng(7)
    rows = [(i, random.normal(size=6).astype(np.float32).tolist(), int(random.integers(3))) for i in range(150)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # as with large tables
    try:
        found = hard_negatives.mine(table, F.col("vec_id") % 4 == 0).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(map(tuple, found)) == _mined(rows, 5, 3)


def test_label_model_outvotes_a_slip_and_a_useless_voter():
    random = np.random.default_rng(0)
    truth = random.random(3000) < 0.3
    good = [(random.random(3000) < np.where(truth, 0.8, 0.05)) for _ in range(4)]
    copy = good[0] ^ (random.random(3000) < 0.02)  # nearly repeats another voter
    useless = random.random(3000) < 0.4
    rating = np.where(random.random(3000) < 0.1, ~truth, truth)
    label = toxicity.posterior_labels(np.column_stack([*good, copy, useless]), rating.astype(int))
    assert ((label > 0.5) == truth).mean() > 0.97 > 0.92 > (rating == truth).mean()


def test_voters_that_another_one_covers_are_left_out():
    fired = np.array([[1, 1, 0, 0], [1, 0, 0, 0], [0, 0, 1, 0]], bool)
    assert toxicity.choose_voters(fired).tolist() == [0, 2]


def test_toxicity_of_held_out_texts(spark):
    random.seed(4)
    common = [f"word{i}" for i in range(300)]
    # Made-up insults: a fixed one, and a stem with changing endings.
    rows = []
    for i in range(1200):
        own = [random.choice(["Grobnik!", f"zorf{random.choice('abcdefgh')}ik"])] if i % 5 == 0 else []
        rows.append((i, " ".join(random.sample(random.choices(common, k=40) + own, 40 + len(own))), int(i % 5 == 0)))
    odd = [(2000, None, 0), (2001, "", None), (2002, "no rating", None), (2003, "zorfxy " * 50_000, None)]
    table = spark.createDataFrame(rows + odd, "doc_id long, text string, toxic int").withColumn("features", F.lit("kept"))
    model = toxicity.train(table.where("doc_id < 800 or doc_id = 2000"))
    scored = toxicity.score(table, model)
    assert scored.columns == [*table.columns, "toxicity"]
    held = {r.doc_id: r for r in scored.where("doc_id >= 800").collect()}
    assert sum((r.toxicity >= 0.5) == (r.toxic == 1) for i, r in held.items() if i < 2000) >= 398
    assert held[2003].toxicity > 0.5 > held[2001].toxicity and held[2000].features == "kept"
    assert toxicity.score(table.limit(0), model).count() == 0


def test_toxicity_without_both_kinds_of_ratings(spark):
    table = spark.createDataFrame([(1, "a", 1), (2, None, 1)], "doc_id long, text string, toxic int")
    for rated, share in ((table, 1.0), (table.limit(0), 0.0)):
        assert [r.toxicity for r in toxicity.score(table, toxicity.train(rated)).collect()] == [share] * 2
