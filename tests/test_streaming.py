"""Streaming jobs: several micro-batches and a restart give the batch answer."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from cabsight.plans import catalog
from cabsight.sources import tables
from cabsight.streaming.trip_stream import await_queries, start_trip_stream, trigger_options
from tests.helpers import bag

ONCE = trigger_options(available_now=True)


@pytest.fixture(scope="module")
def landing(spark, sf0001):
    """The sf0.001 topic capture split into four files by offset quartile, plus one corrupt message."""
    folder = tempfile.mkdtemp(prefix="landing-")
    msgs = tables.read_trip_messages(spark, sf0001)
    bounds = msgs.approxQuantile("message_offset", [0.25, 0.5, 0.75], 0.0)
    edges = [None, *bounds, None]
    for i in range(4):
        part = msgs
        if edges[i] is not None:
            part = part.filter(F.col("message_offset") > edges[i])
        if edges[i + 1] is not None:
            part = part.filter(F.col("message_offset") <= edges[i + 1])
        part.coalesce(1).write.parquet(os.path.join(folder, f"part-{i}"))
    return folder


def stream_of(spark, folder, max_files=1):
    return (spark.readStream.schema(tables.TABLE_SCHEMAS["trip_messages"])
            .option("maxFilesPerTrigger", str(max_files)).parquet(os.path.join(folder, "*")))


def test_stream_outputs_equal_batch(spark, sf0001, landing):
    out = tempfile.mkdtemp(prefix="stream-out-")
    zones = tables.read_zone_table(spark, sf0001)
    queries = start_trip_stream(stream_of(spark, landing), zones, out, trigger=ONCE, include_position=True)
    await_queries(queries)
    assert all(q.lastProgress is not None for q in queries.values())
    batch_clean = catalog.clean_trips(spark, sf0001)
    assert bag(spark.read.parquet(f"{out}/clean").collect()) == bag(batch_clean.collect())
    assert bag(spark.read.parquet(f"{out}/joined").collect()) == bag(catalog.joined_trips(spark, sf0001).collect())
    assert bag(spark.read.parquet(f"{out}/anomalies").collect()) == \
        bag(catalog.anomalous_trips(spark, sf0001).collect())


def test_restart_adds_nothing_and_picks_up_new_files(spark, sf0001, landing):
    zones = tables.read_zone_table(spark, sf0001)
    base = tempfile.mkdtemp(prefix="restart-")
    src = os.path.join(base, "src")
    parts = sorted(os.listdir(landing))
    msgs = spark.read.parquet(os.path.join(landing, parts[0]))
    msgs.write.parquet(os.path.join(src, parts[0]))
    await_queries(start_trip_stream(stream_of(spark, src), zones, f"{base}/out", trigger=ONCE))
    first = spark.read.parquet(f"{base}/out/clean").count()
    # a restart with no new input writes nothing
    await_queries(start_trip_stream(stream_of(spark, src), zones, f"{base}/out", trigger=ONCE))
    assert spark.read.parquet(f"{base}/out/clean").count() == first
    for p in parts[1:]:
        spark.read.parquet(os.path.join(landing, p)).write.parquet(os.path.join(src, p))
    await_queries(start_trip_stream(stream_of(spark, src), zones, f"{base}/out", trigger=ONCE))
    for name, batch in [("clean", catalog.clean_trips), ("anomalies", catalog.anomalous_trips)]:
        assert spark.read.parquet(f"{base}/out/{name}").count() == batch(spark, sf0001).count()


def test_shared_parse_stream_writes_the_same_datasets(spark, sf0001, landing):
    from cabsight.streaming.trip_stream import read_shared_output, start_trip_stream_shared
    zones = tables.read_zone_table(spark, sf0001)
    base = tempfile.mkdtemp(prefix="shared-")
    q = start_trip_stream_shared(stream_of(spark, landing), zones, base, trigger=ONCE, include_position=True)
    await_queries({"shared": q})
    for name, batch in [("clean", catalog.clean_trips), ("joined", catalog.joined_trips),
                        ("anomalies", catalog.anomalous_trips)]:
        assert bag(read_shared_output(spark, base, name).collect()) == bag(batch(spark, sf0001).collect()), name
