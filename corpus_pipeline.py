"""Turn a table of raw documents into packed training sequences.

Each stage takes the documents that the one before it kept and returns documents
with the same columns; the last returns the pieces of the training sequences.
``run`` writes every stage as Parquet below the session's shared folder, so that a
lost executor never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabsight.llm import near_copies, quality, queries, repeats, secret_scan
from cabsight.session import fresh_dir
from cabsight.sources.tables import table_path


def _with_text(docs: DataFrame, text) -> DataFrame:
    """The documents with a new text and, where they have it, its length."""
    changed = {"text": text}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.length(text).cast(docs.schema["n_chars"].dataType)
    return docs.withColumns(changed)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model of the rated documents finds neither toxic nor poor."""
    return quality.select(docs, queries.quality_model(spark, sf_dir)).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-copies."""
    copies = near_copies.near_copies(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one holds; those left empty go.

    A text without such a passage stays as it is, white space included.
    """
    found = repeats.remove_repeats(docs, size=13)
    found = found.where((F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_words")))
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    return _with_text(found, text).select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with credentials replaced by a marker."""
    found = secret_scan.find_secrets(docs, secret_scan.train(docs), spans="_spans")
    return _with_text(found, secret_scan.mask(F.col("text"), F.col("_spans"))).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of training sequences of 2048 tokens, with their token ids."""
    return queries.packed(docs)


STAGES = [
    ("quality", keep_good),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    folder = fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
