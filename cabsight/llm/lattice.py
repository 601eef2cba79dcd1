"""Language-model scores from a subword lattice.

The pieces of an existing vocabulary span a lattice over each word: every way to
cut the word into pieces is a path, weighted by the product of its piece
probabilities. A forward recursion in log space sums all paths, so a text's
probability does not depend on one chosen segmentation. Piece probabilities start
from the vocabulary's own scores and are fitted once to the words of the training
texts, each weighted by its count in the whole corpus.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from functools import lru_cache

import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabsight.llm.arrow import blocks
from cabsight.session import shared_root

WORD_START = "▁"
END = b""  # the token that closes each text

SMOOTHING = 0.1
FREQUENT_WORDS = 100_000
REMEMBERED_WORDS = 400_000


class Pieces:
    """Log-probabilities of subword pieces, and the lattice they span over a word."""

    def __init__(self, log_p: dict[str, float]):
        self.log_p = log_p
        self.prefixes = {piece[:i] for piece in log_p for i in range(1, len(piece) + 1)}
        self.byte = [log_p.get(f"<0x{i:02X}>", math.log(1e-9)) for i in range(256)]

    def edges(self, word: str) -> list[list[tuple[int, str | None, float]]]:
        """For each place in the word, the pieces that end there: start, piece, log-probability.

        A character outside the vocabulary is spelled by its bytes (piece None).
        """
        word = WORD_START + word
        log_p, prefixes, size = self.log_p, self.prefixes, len(word)
        ending: list = [[] for _ in range(size + 1)]
        for start in range(size):
            found = False
            for end in range(start + 1, size + 1):
                piece = word[start:end]
                if piece not in prefixes:
                    break
                if piece in log_p:
                    ending[end].append((start, piece, log_p[piece]))
                    found = found or end == start + 1
            if not found:
                spelled = sum(self.byte[b] for b in word[start].encode("utf-8", "replace"))
                ending[start + 1].append((start, None, spelled))
        return ending

    def forward(self, ending: list) -> list[float]:
        """Log-probability of all paths from the word's start to each place."""
        alpha = [0.0]
        for incoming in ending[1:]:
            if len(incoming) == 1:
                alpha.append(alpha[incoming[0][0]] + incoming[0][2])
                continue
            paths = [alpha[start] + p for start, _, p in incoming]
            most = max(paths)
            alpha.append(most + math.log(sum([math.exp(p - most) for p in paths])))
        return alpha

    def log_probability(self, word: str) -> float:
        return self.forward(self.edges(word))[-1]

    def expected(self, word: str, times: int, counts: dict[str, float]) -> None:
        """Add how often each piece is expected in ``times`` occurrences of the word."""
        ending = self.edges(word)
        alpha = self.forward(ending)
        reach = [0.0] * (len(ending) - 1) + [1.0]
        for end in range(len(ending) - 1, 0, -1):
            if reach[end]:
                for start, piece, p in ending[end]:
                    share = reach[end] * math.exp(alpha[start] + p - alpha[end])
                    reach[start] += share
                    if piece:
                        counts[piece] += times * share


@lru_cache(maxsize=2)
def vocabulary(model_file: str) -> Pieces:
    """The pieces of a vocabulary file, weighted by its scores.

    Scores that are merge ranks (minus the rank) count as frequency ranks.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i))]
    scores = [max(model.get_score(i), -1e6) for i in ids]
    ranked = all(score == int(score) for score in scores)
    weights = [-math.log(2 - score) if ranked else score for score in scores]
    total = math.log(sum(math.exp(w) for w in weights))
    return Pieces({model.id_to_piece(i): w - total for i, w in zip(ids, weights, strict=True)})


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def _count_tokens(df: DataFrame) -> DataFrame:
    """How often each token of the texts occurs in those to learn from; 0 if only in others."""
    def run(batches):
        seen: Counter = Counter()

        def rows():
            return pa.RecordBatch.from_arrays(
                [pa.array(list(seen), pa.binary()), pa.array(list(seen.values()), pa.int64())], ["token", "n"])

        for batch in blocks(batches):
            for value, learn in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                words = _words(value)
                if learn:
                    seen.update(words)
                    seen[END] += 1
                else:
                    for word in {*words, END}:
                        seen[word] += 0
            if len(seen) > REMEMBERED_WORDS:
                yield rows()
                seen = Counter()
        yield rows()

    return df.mapInArrow(run, "token binary, n long").groupBy("token").agg(F.sum("n").alias("n"))


def _fit(counts: DataFrame, model_file: str) -> tuple[dict[str, float], float]:
    """Log-probabilities of the vocabulary's pieces and of a text's end, fitted to counted words."""
    def expect(batches):
        pieces, found = vocabulary(model_file), defaultdict(float)
        for batch in batches:
            for word, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if word == END:
                    found[""] += n
                else:
                    pieces.expected(word.decode("utf-8", "replace"), n, found)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.float64())], ["piece", "n"])

    expected = dict(counts.where("n > 0").mapInArrow(expect, "piece string, n double")
                    .groupBy("piece").agg(F.sum("n")).collect())
    start = vocabulary(model_file).log_p
    ends = expected.pop("", 0.0) + SMOOTHING
    total = sum(expected.values()) + SMOOTHING * len(start) + ends
    return {p: math.log((expected.get(p, 0.0) + SMOOTHING) / total) for p in start}, math.log(ends / total)


def score(df: DataFrame, model_file: str, learn_from: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score each whole text with a model of the texts for which ``learn_from`` is true.

    One row per row of ``df``: its ``key``; ``n_tokens``: words and the closing
    token; ``n_known``: those among the ``train_tokens`` tokens learnt from;
    ``base_score``: log10 probability by smoothed token counts; ``score``: log10
    probability of the text by the subword lattice.

    A null or empty text has the closing token alone. Repeated rows are scored
    each on their own; an empty table has no scores. Each distinct word of the
    corpus passes the lattice once. The word table stays distributed; only the
    vocabulary's pieces and the ``FREQUENT_WORDS`` commonest tokens, both of fixed
    size, pass the driver. Texts find all other tokens by a join.
    """
    spark = df.sparkSession
    shared_root(spark)
    counts = _count_tokens(df.select(text, learn_from.alias("learn"))).checkpoint()
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    log_p, log_end = _fit(counts, model_file)

    def weigh(batches):
        pieces = Pieces(log_p)
        for batch in batches:
            found = [log_end if word == END else pieces.log_probability(word.decode("utf-8", "replace"))
                     for word in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.float64())], ["token", "times", "log_p"])

    spread = math.log10(tokens + SMOOTHING * (distinct + 1))
    words = (counts.mapInArrow(weigh, "token binary, times long, log_p double")
             .select("token", (F.col("times") > 0).cast("int").alias("known"),
                     (F.log10(F.col("times") + SMOOTHING) - spread).alias("base"),
                     (F.col("log_p") / math.log(10)).alias("own"), "times").checkpoint())
    common = words.where(F.col("times") >= _common_from(words)).collect()
    frequent = spark.sparkContext.broadcast({bytes(r.token): (r.known, r.base, r.own) for r in common})

    def run(batches):
        known = frequent.value
        for batch in blocks(batches):
            sums, rare_rows, rare, times = [], [], [], []
            for row, value in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), strict=True):
                words = _words(value)
                words.append(END)
                seen = base = own = 0
                for word, n in Counter(words).items():
                    found = known.get(word)
                    if found:
                        seen, base, own = seen + n * found[0], base + n * found[1], own + n * found[2]
                    else:
                        rare_rows.append(row)
                        rare.append(word)
                        times.append(n)
                # No word holds white space, so this token meets none of the table.
                sums.append((b"\n%d" % row, len(words), seen, base, own))
            token, *totals = zip(*sums, strict=True)
            yield _rows(batch.column(0), batch.column(1), token, None, totals)
            yield _rows(pa.array(rare_rows, pa.int64()), pa.nulls(len(rare), batch.column(1).type), rare, times, None)

    schema = (f"row long, key {df.schema[key].dataType.simpleString()}, token binary, n int, n_tokens long, "
              "seen long, base_sum double, own_sum double")
    rows = df.select(F.monotonically_increasing_id().alias("row"), F.col(key), F.col(text)).mapInArrow(run, schema)
    total = {name: F.sum(F.coalesce(F.col(whole), F.lit(0)) + F.coalesce(F.col("n") * F.col(each), F.lit(0))).alias(name)
             for name, whole, each in (("n_known", "seen", "known"), ("base_score", "base_sum", "base"),
                                       ("score", "own_sum", "own"))}
    return rows.join(words.drop("times"), "token", "left").groupBy("row").agg(
        F.max("key").alias(key), F.sum("n_tokens").alias("n_tokens"), total["n_known"],
        F.lit(tokens).cast("long").alias("train_tokens"), total["base_score"], total["score"]).drop("row")


def _common_from(words: DataFrame, most: int = FREQUENT_WORDS) -> int:
    """The least count that at most ``most`` tokens reach.

    Tokens are totalled by the size of their count, in steps of a tenth, so the driver gets a
    few hundred numbers and no task sorts the word table.
    """
    step = F.floor(10 * F.log2(F.col("times")))
    sizes = (words.where(F.col("times") > 0).groupBy(step.alias("step"))
             .agg(F.count(F.lit(1)).alias("n"), F.min("times").alias("least")).collect())
    least, held = 1 << 62, 0
    for size in sorted(sizes, reverse=True):
        held += size.n
        if held > most:
            break
        least = size.least
    return least


def _rows(row, key, token, times, totals) -> pa.RecordBatch:
    empty = [pa.nulls(len(token), t) for t in (pa.int64(), pa.int64(), pa.float64(), pa.float64())]
    totals = [pa.array(x, e.type) for x, e in zip(totals, empty, strict=True)] if totals else empty
    times = pa.nulls(len(token), pa.int32()) if times is None else pa.array(times, pa.int32())
    return pa.RecordBatch.from_arrays([row, key, pa.array(token, pa.binary()), times, *totals],
                                      ["row", "key", "token", "n", "n_tokens", "seen", "base_sum", "own_sum"])


def held_out(key: str = "doc_id") -> Column:
    """True for the tenth of the documents that training leaves out, by a checksum of the key."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit(""))) % 10 == 0
