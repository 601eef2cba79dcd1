"""Option maps of the topic adapters and triggers."""

from cabsight.sources.kafka import publish_options, topic_source_options
from cabsight.streaming.trip_stream import trigger_options


def test_topic_source_replays_and_tolerates_expired_offsets():
    opts = topic_source_options("broker:9092", "trips", extra={"maxOffsetsPerTrigger": "10000"})
    assert opts == {"kafka.bootstrap.servers": "broker:9092", "subscribe": "trips",
                    "startingOffsets": "earliest", "failOnDataLoss": "false",
                    "maxOffsetsPerTrigger": "10000"}


def test_publish_waits_for_all_replicas_with_retries():
    assert publish_options("broker:9092", "trips") == {
        "kafka.bootstrap.servers": "broker:9092", "topic": "trips", "kafka.acks": "all", "kafka.retries": "3"}


def test_triggers():
    assert trigger_options() == {"processingTime": "30 seconds"}
    assert trigger_options(available_now=True) == {"availableNow": True}


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()
