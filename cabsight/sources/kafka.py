"""Topic adapters: read the trip topic as a stream and publish trips to it.

Both use Spark's Kafka connector (``spark-sql-kafka``), which must be on the
classpath. The stream is renamed to the message table's columns, so every
operator downstream works on a captured table and on the live topic alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def topic_source_options(servers: str, topic: str, starting_offsets: str = "earliest",
                         fail_on_data_loss: bool = False,
                         extra: dict[str, str] | None = None) -> dict[str, str]:
    """Options of the topic source: replay from the earliest offset and keep going
    when old offsets have expired. ``extra`` passes e.g. ``maxOffsetsPerTrigger``
    or ``minPartitions`` through."""
    opts = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "true" if fail_on_data_loss else "false",
    }
    opts.update(extra or {})
    return opts


def read_topic(spark: SparkSession, servers: str, topic: str, **kwargs) -> DataFrame:
    """The trip topic as an unbounded table of (topic_partition, message_offset, payload, broker_ts)."""
    raw = spark.readStream.format("kafka").options(**topic_source_options(servers, topic, **kwargs)).load()
    return raw.select(
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("message_offset"),
        F.col("value").alias("payload"),
        F.col("timestamp").cast("timestamp_ntz").alias("broker_ts"),
    )


def publish_options(servers: str, topic: str, acks: str = "all", retries: int = 3) -> dict[str, str]:
    """Options of the topic sink: wait for all replicas, retry three times."""
    return {
        "kafka.bootstrap.servers": servers,
        "topic": topic,
        "kafka.acks": acks,
        "kafka.retries": str(retries),
    }


def publish(messages: DataFrame, servers: str, topic: str, **kwargs) -> None:
    """Send each row's ``payload`` text as one keyless message."""
    (messages.select(F.col("payload").cast("binary").alias("value"))
     .write.format("kafka").options(**publish_options(servers, topic, **kwargs)).save())
