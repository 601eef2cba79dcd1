"""The streaming job: topic -> parse -> complete -> measures -> flag -> three Parquet datasets.

The stream is stateless from source to sink: every operator is a projection,
a filter, a generator or a join with the static zone table, so each micro-batch
is processed independently and the result does not depend on how messages
are split into batches. Each output has its own checkpoint; the Parquet file
sink's commit log makes a restart resume without writing a message twice.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cabsight.operators.messages import decode_envelope, parse_messages
from cabsight.operators.zones import fits_broadcast, with_zones
from cabsight.plans.trips import trip_sets
from cabsight.schemas import ANOMALY_COLUMNS, CLEAN_COLUMNS, JOINED_COLUMNS, POSITION_COLUMNS

DATASETS = ("clean", "joined", "anomalies")


@dataclass
class TripStreams:
    clean: DataFrame
    joined: DataFrame
    anomalies: DataFrame


def spread_messages(messages: DataFrame, partitions: int | None) -> DataFrame:
    """Hash-spread each micro-batch over ``partitions`` tasks before parsing.

    For sources that deliver few splits per batch (a single-partition topic,
    one landed file). A topic source is better served by its own
    ``minPartitions`` option, which splits offset ranges without a shuffle.
    """
    if not partitions:
        return messages
    return messages.repartition(partitions, F.xxhash64("topic_partition", "message_offset"))


def trip_streams(messages: DataFrame, zones: DataFrame, include_position: bool = False,
                 partitions: int | None = None) -> TripStreams:
    """The three datasets of the stream as (streaming) DataFrames.

    ``messages`` has the topic's columns (topic_partition, message_offset,
    payload, broker_ts). With ``include_position`` each dataset leads with the
    message coordinates, which lets a reader audit exactly-once delivery.
    ``partitions`` spreads each micro-batch before parsing (see ``spread_messages``).
    """
    keep = POSITION_COLUMNS if include_position else []
    parsed = parse_messages(decode_envelope(spread_messages(messages, partitions)))
    sets = trip_sets(parsed, zones, keep=list(POSITION_COLUMNS))
    joined = with_zones(sets.clean, zones, fits_broadcast(zones))
    return TripStreams(
        clean=sets.clean.select(*keep, *CLEAN_COLUMNS),
        joined=joined.select(*keep, *JOINED_COLUMNS),
        anomalies=sets.anomalies.select(*keep, *ANOMALY_COLUMNS),
    )


def trigger_options(trigger_secs: float | None = 30, available_now: bool = False) -> dict:
    """A processing-time trigger (commit every ``trigger_secs``), or run what is there and stop."""
    if available_now:
        return {"availableNow": True}
    return {"processingTime": f"{trigger_secs} seconds"}


def write_stream(df: DataFrame, path: str, checkpoint: str, trigger: dict, name: str | None = None) -> StreamingQuery:
    """Append each micro-batch to a Parquet directory, with its own checkpoint."""
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("path", path).option("checkpointLocation", checkpoint)
              .trigger(**trigger))
    if name:
        writer = writer.queryName(name)
    return writer.start()


def start_trip_stream(messages: DataFrame, zones: DataFrame, base_path: str,
                      checkpoint_root: str | None = None, trigger: dict | None = None,
                      include_position: bool = False,
                      partitions: int | None = None) -> dict[str, StreamingQuery]:
    """Start the three sinks: ``base_path``/clean, /joined and /anomalies.

    Checkpoints go to ``checkpoint_root``/<dataset> (default
    ``base_path``/checkpoints). A checkpoint and its output directory belong
    together: reset neither alone.
    """
    streams = trip_streams(messages, zones, include_position, partitions)
    ckpt = (checkpoint_root or f"{base_path}/checkpoints").rstrip("/")
    trig = trigger or trigger_options()
    return {name: write_stream(getattr(streams, name), f"{base_path}/{name}", f"{ckpt}/{name}", trig)
            for name in DATASETS}


def await_queries(queries: dict[str, StreamingQuery]) -> None:
    """Wait for all queries to finish (``availableNow`` runs); a failure of one stops the others."""
    running = list(queries.values())
    while running:
        for q in running:
            try:
                q.awaitTermination(1)
            except StreamingQueryException as failure:
                _stop_all(running)
                raise RuntimeError(f"stream {q.name or q.id} failed: {failure}") from failure
        running = [q for q in running if q.isActive or q.exception() is not None]


def _stop_all(queries: Iterable[StreamingQuery]) -> None:
    for q in queries:
        q.stop()


def run_until_any_stops(queries: dict[str, StreamingQuery]) -> None:
    """Block, as a long-running job does, until any of the queries ends, and then stop the others.

    A failure of the one that ended is raised once all have stopped.
    """
    try:
        while all(q.isActive for q in queries.values()):
            next(iter(queries.values())).awaitTermination(1)
    except StreamingQueryException:
        pass  # raised below, from the query itself
    _stop_all(queries.values())
    for name, q in queries.items():
        if q.exception() is not None:
            raise RuntimeError(f"stream {name} failed: {q.exception()}")


def start_trip_stream_shared(messages: DataFrame, zones: DataFrame, base_path: str,
                             checkpoint: str | None = None, trigger: dict | None = None,
                             include_position: bool = False) -> StreamingQuery:
    """One query that parses each micro-batch once and writes all three datasets.

    The three-query job parses the topic once per sink; at volume this variant
    saves two of three JSON parses. Each batch is written to
    ``<dataset>/batch-<id>`` with overwrite, so a batch replayed after a
    failure replaces its own files and nothing is written twice. It keeps one
    checkpoint for the three outputs, so they always advance together. Read
    the outputs with :func:`read_shared_output`.
    """
    keep = list(POSITION_COLUMNS)
    lead = keep if include_position else []
    flagged = trip_sets(parse_messages(decode_envelope(messages)), zones, keep=keep).flagged
    small = fits_broadcast(zones)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            normal = batch.filter(~F.col("is_anomaly"))
            clean = normal.select(*lead, *CLEAN_COLUMNS)
            outputs = {
                "clean": clean,
                "joined": with_zones(normal.select(*lead, *CLEAN_COLUMNS), zones, small).select(
                    *lead, *JOINED_COLUMNS),
                "anomalies": batch.filter(F.col("is_anomaly")).select(*lead, *ANOMALY_COLUMNS),
            }
            for name, df in outputs.items():
                df.write.mode("overwrite").parquet(f"{base_path}/{name}/batch-{batch_id:020d}")
        finally:
            batch.unpersist()

    return (flagged.writeStream.foreachBatch(write_batch)
            .option("checkpointLocation", checkpoint or f"{base_path}/checkpoint")
            .trigger(**(trigger or trigger_options())).start())


def read_shared_output(spark: SparkSession, base_path: str, name: str) -> DataFrame:
    """One dataset written by :func:`start_trip_stream_shared`, all batches together."""
    return spark.read.parquet(f"{base_path}/{name}/batch-*")
