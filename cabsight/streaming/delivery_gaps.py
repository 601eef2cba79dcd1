"""Messages that were sent to the topic but never arrived, found while both streams run on."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabsight.operators.messages import message_digest
from cabsight.streaming.running_reports import utc_instant, wall_clock


def delivery_gaps(sent: DataFrame, received: DataFrame, within: timedelta = timedelta(hours=1),
                  delay: timedelta = timedelta(minutes=10)) -> DataFrame:
    """Sent messages without an equal payload on the topic from ``sent_at`` to ``within`` later.

    ``sent`` is the ingest's own log as a stream (``payload``, ``sent_at``, ``source_file``,
    ``line_number``), ``received`` the topic. Each gap is reported once, as soon as both
    streams are past the time in which the message could still arrive. Rows may come
    up to ``delay`` out of order. The join keeps one digest per message of either
    side, and only for the last ``within`` plus ``delay``.
    """
    wait, late = (f"{d // timedelta(seconds=1)} seconds" for d in (within, delay))
    log = (sent.filter(F.col("payload").isNotNull())
           .select("source_file", "line_number", message_digest(F.col("payload")).alias("digest"),
                   utc_instant(F.col("sent_at")).alias("sent")).withWatermark("sent", late))
    topic = (received.filter(F.col("payload").isNotNull())
             .select(message_digest(F.col("payload")).alias("arrived_digest"),
                     utc_instant(F.col("broker_ts")).alias("arrived")).withWatermark("arrived", late))
    match = ((F.col("digest") == F.col("arrived_digest")) & (F.col("arrived") >= F.col("sent"))
             & (F.col("arrived") <= F.col("sent") + F.expr(f"INTERVAL {wait}")))
    return (log.join(topic, match, "left_outer").filter(F.col("arrived_digest").isNull())
            .select("source_file", "line_number", wall_clock(F.col("sent")).alias("sent_at")))
