"""The input tables, read by name from a folder of Parquet files.

Every reader passes an explicit schema, so no job infers types and an empty or
missing column fails loudly at planning time instead of mid-run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabsight import schemas

TABLE_SCHEMAS = {
    "trip_lines": schemas.TRIP_LINES_SCHEMA,
    "trip_messages": schemas.MESSAGE_TABLE_SCHEMA,
    "trip_archive": schemas.ARCHIVE_SCHEMA,
    "zone_lookup": schemas.ZONE_TABLE_SCHEMA,
    "zone_update": schemas.ZONE_TABLE_SCHEMA,
    "live_messages": schemas.MESSAGE_TABLE_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the tables in ``TABLE_SCHEMAS``."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_trip_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "trip_lines")


def read_trip_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "trip_messages")


def read_trip_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "trip_archive")


def read_zone_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "zone_lookup")


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table as a file stream; files added later are picked up.

    A table stored as a folder of part files streams that folder. A table
    stored as single files, ``<name>*.parquet``, streams those of ``tables_dir``.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(tables_dir, name)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}*.parquet").parquet(tables_dir)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path of any store that Spark reads is a folder."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    return store.exists(folder) and store.getFileStatus(folder).isDirectory()
