"""Runnable queries of the training-data operators over a folder of Parquet tables."""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabsight.llm import byte_pairs, fingerprints, html_text, lattice, near_copies, nearest, packing, quality, ranked_search, repeats, secret_scan, toxicity
from cabsight.llm.neighbour_texts import with_next
from cabsight.llm.ranges import hashed_sample
from cabsight.sources.tables import table_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digest of each document's tokens, and digest of the bytes they decode to."""
    ranks = _tokenizer("byte_bpe_multi_50k.tiktoken")
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    tokens = byte_pairs.encode(documents, ranks).drop("text")
    return byte_pairs.decode(tokens, ranks).select(
        "doc_id", F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def packed(documents: DataFrame) -> DataFrame:
    """The documents' token ids, cut into pieces of training sequences of 2048 tokens."""
    return packing.pack(documents, _tokenizer("byte_bpe_50k.tiktoken"), end_id=1, length=2048)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences, with a checksum of its token ids."""
    return packed(_table(spark, tables_dir, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of each document, by a model of nine tenths of the documents."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    scores = lattice.score(documents, _tokenizer("piece_bpe_32k.model"), ~lattice.held_out())
    return scores.select("doc_id", lattice.held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def edited_text_likeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint likeness of each document to an edited copy of itself and to the next document.

    The edited copy ends with the beginning of the next document instead of the
    last third of its own text.
    """
    def compare(keys, texts):
        whole = texts.to_pylist()
        edited = [a[:len(a) - len(a) // 3] + b[:len(a) // 3] for a, b in zip(whole, whole[1:])]
        own, other = fingerprints.signatures(texts), fingerprints.signatures(pa.array(edited, pa.string()))
        arrays = [[len(a) for a in whole[:-1]], [hashlib.sha256(e.encode()).hexdigest() for e in edited],
                  fingerprints.to_text(own[:-1]), fingerprints.to_text(other),
                  fingerprints.likeness(own[:-1], other), fingerprints.likeness(own[:-1], own[1:])]
        return [keys, *map(pa.array, arrays)]

    documents = _table(spark, tables_dir, "documents")
    return with_next(documents, "doc_id", "text", "doc_id long, n_chars long, edited_sha256 string, "
                     "fingerprint string, edited_fingerprint string, near_edited double, near_next double", compare)


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of credentials in each document, with a digest of those that rules find."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = secret_scan.find_secrets(documents, secret_scan.train(documents))
    by_rule = F.filter("spans", lambda s: s["kind"] != secret_scan.RANDOM)
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind, *_ in secret_scan.RULES]
    return found.select("doc_id", *counts, F.sha2(secret_scan.written(by_rule), 256).alias("base_sha256"),
                        secret_scan.written(F.col("spans")).alias("spans"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that repeat a passage of an earlier one, and a digest of the rest."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return repeats.remove_repeats(documents, size=13).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def quality_model(spark: SparkSession, tables_dir: str, sample: int = 20_000) -> quality.Model:
    """A model of at most ``sample`` rated documents: toxic ones have grade 0, poor ones 1, good ones 2."""
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    labels = _table(spark, tables_dir, "labels").select("doc_id", grade.alias("grade"))
    # The sample is chosen before the texts are read, so they need no shuffle.
    chosen = hashed_sample(labels.where(F.col("grade").isNotNull()), "doc_id", sample)
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return quality.train(documents.join(F.broadcast(chosen), "doc_id"), 3, sample)


def good_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that are probably neither toxic nor poor, with their expected grade."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return quality.select(documents, quality_model(spark, tables_dir)).drop("text")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of each web page."""
    pages = _table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return html_text.extract(pages).select(
        "page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-copies that each document belongs to, and which one to keep."""
    return near_copies.near_copies(_table(spark, tables_dir, "documents").select("doc_id", "text"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth one."""
    vectors = _table(spark, tables_dir, "embeddings")
    return nearest.nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0), count=5)


def best_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that best match each benchmark item, to find items that leaked into the corpus."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return ranked_search.search(documents, _table(spark, tables_dir, "benchmark"), count=10)


def toxicity_model(spark: SparkSession, tables_dir: str, sample: int = 20_000) -> toxicity.Model:
    """A model of at most ``sample`` rated documents, without the fifth that is held out."""
    rated = _table(spark, tables_dir, "labels").where(F.col("toxic").isNotNull() & ~_kept_from_training())
    chosen = hashed_sample(rated.select("doc_id", "toxic"), "doc_id", sample)
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return toxicity.train(documents.join(F.broadcast(chosen), "doc_id"))


def _kept_from_training() -> Column:
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How probably each document is toxic, and whether the model could have learnt from it."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = toxicity.score(documents, toxicity_model(spark, tables_dir), name="score")
    return scored.select("doc_id", _kept_from_training().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
