"""Find credentials in documents, with DataFrame expressions only.

Rules find secrets of known form: assigned passwords and keys, access key ids and
long hexadecimal strings. Two character Markov models find the rest: one of random
strings, one of ordinary identifiers. A long string that is much likelier under the
first is a secret. The models learn from labelled strings of the documents
themselves: the values that the rules found, and the other words.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabsight.llm.ranges import hashed_sample

VALUE = "[A-Za-z0-9+/_.=-]+"
ASSIGNED = rf"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?({VALUE})"""
# Name, pattern, group whose length counts, least length.
RULES = [("assign", ASSIGNED, 1, 8), ("access", "AKIA[A-Z0-9]{12,}", 0, 16), ("hex", "[0-9a-f]{32,}", 0, 32)]

# Strings that the Markov models judge; they have no dots, which end sentences.
STRING = "[A-Za-z0-9+/_=-]{16,}"
RANDOM = "random"
LEAST_RATIO = 12.0

SPAN = "array<struct<start: int, rank: int, stop: int, kind: string>>"


LOWEST = -(2**31) + 1


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _running(values: Column, merge: Callable[[Column, Column], Column], start: int) -> Column:
    """Running totals of an array of integers under ``merge``.

    Arrays grow only within blocks of about the root of their number of values, as
    each step copies what it adds to.
    """
    def merged(array):
        return F.aggregate(array, F.lit(start), merge)

    def totals(array):
        step = F.ceil(F.sqrt(F.size(array))).cast("int")
        cut = F.transform(F.sequence(F.lit(0), F.size(array) - 1, step), lambda at: F.slice(array, at + 1, step))
        return _let(cut, lambda blocks: _let(F.transform(blocks, merged), lambda sums: F.flatten(F.transform(
            blocks, lambda block, i: F.slice(F.aggregate(
                block, F.array(merged(F.slice(sums, F.lit(1), i))),
                lambda done, x: F.concat(done, F.array(merge(F.element_at(done, -1), x)))), 2, F.size(block))))))

    return _let(values, lambda array: F.when(F.size(array) > 0, totals(array)).otherwise(array))


def _spans(text: Column, pattern: str, group: int, kind: str, rank: int, wanted: Callable[[Column], Column]) -> Column:
    """Places of the pattern's leftmost non-overlapping matches whose group is ``wanted``, in code points.

    The text before each match is matched too, so that lengths add up to places.
    """
    before = F.regexp_extract_all(text, F.lit(rf"(?s)\G(.*?)(?:{pattern})"), F.lit(1))
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    matches = F.arrays_zip(before.alias("before"), whole.alias("whole"), value.alias("value"))

    def placed(found):
        stops = _running(F.transform(found, lambda x: F.length(x["before"]) + F.length(x["whole"])),
                         lambda a, b: a + b, 0)
        return F.array_compact(F.zip_with(found, stops, lambda x, stop: F.when(wanted(x["value"]), F.struct(
            (stop - F.length(x["whole"])).alias("start"), F.lit(rank).alias("rank"), stop.alias("stop"),
            F.lit(kind).alias("kind")))))

    return F.when(text.rlike(pattern), _let(matches, placed).cast(SPAN)).otherwise(F.array().cast(SPAN))


def _without_overlaps(known: Column, random: Column) -> Column:
    """All known spans, and the random ones that touch none of them, by start and kind."""
    def by_rule(span):
        return span["kind"] != RANDOM

    def further(a, b):
        return F.greatest(a, b)

    def apart(spans):
        # The furthest stop of the known spans up to each one, and the (negated) next start from there on.
        reach = _running(F.transform(spans, lambda s: F.when(by_rule(s), s["stop"]).otherwise(LOWEST)), further, LOWEST)
        ahead = F.transform(F.reverse(spans), lambda s: F.when(by_rule(s), -s["start"]).otherwise(LOWEST))
        around = F.arrays_zip(reach.alias("reach"), F.reverse(_running(ahead, further, LOWEST)).alias("next"))
        return F.array_compact(F.zip_with(spans, around, lambda s, near: F.when(
            by_rule(s) | ((near["reach"] <= s["start"]) & (-near["next"] >= s["stop"])), s)))

    return _let(F.array_sort(F.concat(known, random)), apart)


def _pairs(string: Column) -> Column:
    """Places of a string's character pairs in a table of 128 by 128."""
    codes = F.transform(F.split(string, ""), F.ascii)
    return F.zip_with(F.slice(codes, 1, F.size(codes) - 1), F.slice(codes, 2, F.size(codes) - 1),
                      lambda a, b: a * 128 + b)


def train(documents: DataFrame, sample: int = 20_000, key: str = "doc_id", text: str = "text") -> list[float]:
    """Log-likelihood ratio of each character pair, random strings over ordinary ones.

    The labelled strings come from at most ``sample`` documents, fixed by a hash
    of their key. Only counts of character pairs reach the driver, at most 128
    times 128 per label.
    """
    chosen = hashed_sample(documents.select(key), key, sample)
    texts = documents.select(key, text).join(F.broadcast(chosen.distinct()), key).select(text)
    secrets = F.flatten(F.array(*[F.regexp_extract_all(text, F.lit(p), F.lit(g)) for _, p, g, _ in RULES]))
    others = F.regexp_extract_all(F.regexp_replace(text, "|".join(f"(?:{p})" for _, p, _, _ in RULES), " "),
                                  F.lit("[A-Za-z0-9+/_=-]{6,}"), F.lit(0))
    labelled = texts.select(F.explode(F.array(
        F.struct(F.lit(1).alias("secret"), F.filter(secrets, lambda s: F.length(s) >= 16).alias("strings")),
        F.struct(F.lit(0).alias("secret"), others.alias("strings")))).alias("x")).select("x.*")
    counts = (labelled.select("secret", F.explode("strings").alias("string"))
              .select("secret", F.explode(_pairs(F.col("string"))).alias("pair"))
              .groupBy("secret", "pair").count().collect())
    alphabet = sorted({c for r in counts for c in divmod(r.pair, 128)} | {ord("0")})
    seen = [dict.fromkeys(range(128 * 128), 0.0), dict.fromkeys(range(128 * 128), 0.0)]
    for r in counts:
        if r.pair < 128 * 128:
            seen[r.secret][r.pair] += r["count"]
    ratios = [0.0] * (128 * 128)
    for first in alphabet:
        totals = [sum(s.get(first * 128 + c, 0.0) for c in alphabet) + 0.5 * len(alphabet) for s in seen]
        for second in alphabet:
            pair = first * 128 + second
            if pair < len(ratios):
                ordinary, random = ((s[pair] + 0.5) / t for s, t in zip(seen, totals, strict=True))
                ratios[pair] = math.log(random / ordinary)
    return ratios


def find_secrets(df: DataFrame, ratios: list[float], text: str = "text", spans: str = "spans") -> DataFrame:
    """Add ``spans``, the secrets of each whole text, by start and kind.

    A span has its ``start`` and ``stop`` (code points, end exclusive) and
    ``kind``: ``assign``, ``access``, ``hex``, or ``random`` for strings that only
    the Markov models found. A null or empty text has none. An existing column
    named ``spans`` is replaced; an empty table stays empty.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    table = F.split(F.lit(",".join(f"{r:.4f}" for r in ratios)), ",").cast("array<double>")
    known = F.array_sort(F.flatten(F.array(*[
        _spans(whole, pattern, group, kind, rank, lambda value, least=least: F.length(value) >= least)
        for rank, (kind, pattern, group, least) in enumerate(RULES)])))

    def is_random(string):
        return F.aggregate(_pairs(string), F.lit(0.0), lambda total, pair: total + F.get(table, pair)) >= LEAST_RATIO

    # Only the few texts with random strings are searched once more, for their places.
    strings = F.array_distinct(F.regexp_extract_all(whole, F.lit(STRING), F.lit(0)))
    random = F.when(F.exists(strings, is_random), _spans(whole, STRING, 0, RANDOM, len(RULES), is_random))
    found = df.withColumns({"_known": known, "_random": F.coalesce(random, F.array().cast(SPAN))})
    return found.withColumn(spans, F.when(F.size("_random") == 0, F.col("_known")).otherwise(
        _without_overlaps(F.col("_known"), F.col("_random")))).drop("_known", "_random")


def written(spans: Column) -> Column:
    """Spans as text: kind:start:stop, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def mask(text: Column, spans: Column, by: str = "[SECRET]") -> Column:
    """The text with each span, or run of overlapping spans, replaced."""
    done = F.aggregate(
        spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        lambda done, s: F.struct(
            F.greatest(done["at"], s["stop"]).alias("at"),
            F.when(s["start"] < done["at"], done["out"]).otherwise(F.concat(
                done["out"], F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.lit(by))).alias("out")),
        lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, done).otherwise(text)
