"""Bursts and silences of pickup zones over the live feed.

Both are runs of trips of one zone without a longer pause. The streaming state keeps one row per
run, not per trip. No trip is too late: it joins the run it belongs to, and may
join two runs into one. Results therefore depend neither on how the topic is cut into
micro-batches nor on the order in which its partitions are read.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cabsight.operators.messages import decode_envelope, message_digest, parse_messages
from cabsight.plans.trips import annotate
from cabsight.schemas import POSITION_COLUMNS
from cabsight.sources.tables import is_folder
from cabsight.streaming.running_reports import session_settings, utc_instant, wall_clock

SILENCE_SCHEMA = "location_id int, silent_since timestamp_ntz, silent_until timestamp_ntz"

# A run's rows are merged in every task before the shuffle, so a busy zone sends few.
_MERGE_EARLY = {"spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"}


def _clean_trips(messages: DataFrame) -> DataFrame:
    """Clean trips of the topic; ``kafka_timestamp`` is the broker's time."""
    return annotate(parse_messages(decode_envelope(messages))).filter(~F.col("is_anomaly"))


def _runs(rows: DataFrame, at: Column, pause: timedelta) -> DataFrame:
    """Per ``location_id``, the first and last moment and the rows of each run.

    Moments up to ``pause`` apart, and exactly that far, belong together.
    """
    # A window ends before its end, so one microsecond more includes an exact pause.
    gap = f"{pause // timedelta(microseconds=1) + 1} microseconds"
    moments = rows.select("location_id", utc_instant(at).alias("moment"))
    return (moments.groupBy("location_id", F.session_window("moment", gap))
            .agg(F.min("moment").alias("first"), F.max("moment").alias("last"), F.count(F.lit(1)).alias("trip_count"))
            .select("location_id", wall_clock(F.col("first")).alias("first"), wall_clock(F.col("last")).alias("last"),
                    "trip_count"))


def pickup_bursts(messages: DataFrame, pause: timedelta = timedelta(minutes=30), least_trips: int = 3) -> DataFrame:
    """Bursts of at least ``least_trips`` pickups in a zone, none more than ``pause`` after the one before.

    Messages with equal payloads are one trip; trips without a pickup time don't count.
    Run it in complete mode.
    """
    once = (messages.withColumn("_digest", message_digest(F.col("payload"))).dropDuplicates(["_digest"])
            .select(*POSITION_COLUMNS, "payload", "broker_ts"))
    trips = _clean_trips(once).filter(F.col("pickup_ts").isNotNull()).withColumnRenamed("pu_location_id", "location_id")
    return (_runs(trips, F.col("pickup_ts"), pause).filter(F.col("trip_count") >= least_trips)
            .select("location_id", F.col("first").alias("burst_start"), F.col("last").alias("burst_end"), "trip_count"))


def start_silence_watch(messages: DataFrame, path: str, checkpoint: str, trigger: dict,
                        limit: timedelta = timedelta(hours=24), state_partitions: int | None = None) -> StreamingQuery:
    """Watch for zones that send no clean trip for longer than ``limit``, by the broker's clock.

    ``path``/silences always holds all silences so far: ``location_id``, ``silent_since`` (the
    last trip before it) and ``silent_until`` (the next trip, NULL while the zone is
    silent). ``path``/alerts gains a row when a silence is first seen, once per silence,
    also across restarts; its ``batch`` tells which micro-batch raised it.
    """
    broker = F.col("kafka_timestamp")
    trips = _clean_trips(messages).select(F.col("pu_location_id").alias("location_id"), broker.alias("at"))
    # Every message moves the clock, clean or not. The clock runs under no location.
    clock = messages.select(F.lit(None).cast("int").alias("location_id"), F.col("broker_ts").alias("at"))
    runs = _runs(trips.unionByName(clock), F.col("at"), limit)

    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.persist()
        try:
            now = batch.agg(F.max("last")).first()[0]
            following = F.lead("first").over(Window.partitionBy("location_id").orderBy("first"))
            silences = (batch.filter(F.col("location_id").isNotNull()).withColumn("silent_until", following)
                        .filter(F.col("silent_until").isNotNull() | (F.lit(now) - F.col("last") > F.lit(limit)))
                        .select("location_id", F.col("last").alias("silent_since"), "silent_until"))
            silences.write.mode("overwrite").parquet(f"{path}/silences")
            raised = silences.select("location_id", "silent_since")
            if is_folder(spark, f"{path}/alerts"):
                # A batch that runs again replaces its own alerts and looks only at earlier ones.
                earlier = spark.read.schema("location_id int, silent_since timestamp_ntz, batch long").parquet(f"{path}/alerts")
                raised = raised.join(earlier.filter(F.col("batch") < batch_id), ["location_id", "silent_since"], "left_anti")
            raised.write.mode("overwrite").parquet(f"{path}/alerts/batch={batch_id}")
        finally:
            batch.unpersist()

    writer = (runs.writeStream.outputMode("complete").foreachBatch(update)
              .option("checkpointLocation", checkpoint).trigger(**trigger))
    with session_settings(messages.sparkSession, _MERGE_EARLY, state_partitions):
        return writer.start()


def start_burst_report(messages: DataFrame, path: str, checkpoint: str, trigger: dict,
                       state_partitions: int | None = None, **options) -> StreamingQuery:
    """Keep ``path`` equal to all bursts seen so far; ``options`` are those of :func:`pickup_bursts`."""
    def replace(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    writer = (pickup_bursts(messages, **options).writeStream.outputMode("complete").foreachBatch(replace)
              .option("checkpointLocation", checkpoint).trigger(**trigger))
    with session_settings(messages.sparkSession, _MERGE_EARLY, state_partitions):
        return writer.start()
