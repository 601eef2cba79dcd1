"""cabsight: taxi trip ingest, quality control, enrichment and reporting on Apache Spark.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so the same code serves batch jobs over Parquet tables and
Structured Streaming jobs over a message topic.
"""

__all__ = ["session", "schemas"]
