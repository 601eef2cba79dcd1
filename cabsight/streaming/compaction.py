"""Merging the small files of a streaming dataset while the stream goes on appending.

The stream's own folder and its commit log stay untouched. A compaction writes
the rows of all files committed since the last one to a new folder beside it,
then the list of these files. The list is the commit: a compaction that breaks
off before it leaves nothing that a reader sees. Files on a list are no longer
read; delete them when no running query can still hold them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cabsight.sources.tables import is_folder

_LIST = T.StructType([T.StructField("merged_rows", T.StringType()), T.StructField("source", T.StringType())])


def _merged(spark: SparkSession, store: str) -> tuple[set[str], set[str]]:
    """(files that compactions replaced, folders that hold their rows)."""
    if not is_folder(spark, f"{store}/lists"):
        return set(), set()
    rows = spark.read.schema(_LIST).parquet(f"{store}/lists/*").collect()
    return {r.source for r in rows}, {r.merged_rows for r in rows}


def _committed(spark: SparkSession, path: str) -> set[str]:
    """Files that the stream has committed; Spark lists them from the sink's log."""
    if not is_folder(spark, f"{path}/_spark_metadata"):
        return set()
    return set(spark.read.schema("_none int").parquet(path).inputFiles())


def compact(spark: SparkSession, path: str, schema: T.StructType) -> int:
    """Merge the files that the stream wrote to ``path`` since the last compaction; how many there were.

    One compaction of a dataset may run at a time.
    """
    store = f"{path.rstrip('/')}_compacted"
    fresh = sorted(_committed(spark, path) - _merged(spark, store)[0])
    if not fresh:
        return 0
    run = uuid.uuid4().hex
    rows = f"{store}/rows/{run}"
    # Adaptive execution sizes the written files.
    spark.read.schema(schema).parquet(*fresh).hint("rebalance").write.parquet(rows)
    listed = spark.createDataFrame([(rows, source) for source in fresh], _LIST)
    listed.coalesce(1).write.parquet(f"{store}/lists/{run}")
    return len(fresh)


def read_compacted(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows of a streaming dataset: the merged files, and those written since."""
    replaced, folders = _merged(spark, f"{path.rstrip('/')}_compacted")
    files = [*sorted(folders), *sorted(_committed(spark, path) - replaced)]
    return spark.read.schema(schema).parquet(*files) if files else spark.createDataFrame([], schema)
