"""Bursts and silences: any split and order of the messages, and a restart, give the same answer."""

import json
import random
import tempfile
from datetime import datetime as dt, timedelta

import pytest

from cabsight.schemas import MESSAGE_TABLE_SCHEMA
from cabsight.streaming import zone_activity
from cabsight.streaming.trip_stream import await_queries, run_until_any_stops, trigger_options

ONCE = trigger_options(available_now=True)
DAY = dt(2020, 2, 1)


def _payload(zone, pickup, fare=10.0, fleet=1):
    end = pickup + timedelta(minutes=20) if pickup else None
    text = lambda t: f"{t.month}/{t.day}/{t.year} {t.hour}:{t.minute:02}" if t else "n/a"
    return json.dumps({
        "vendor_id": fleet, "pickup_datetime": text(pickup), "dropoff_datetime": text(end), "passenger_count": 1,
        "trip_distance": 2.0, "pu_location_id": zone, "do_location_id": 9, "fare_amount": fare, "total_amount": 12.0}).encode()


def _run(spark, batches, start, restart_after):
    """Deliver the batches one by one, and restart the query from its checkpoint on the way."""
    folder = tempfile.mkdtemp(prefix="feed-")

    def deliver(some, first):
        for i, rows in enumerate(some, first):
            spark.createDataFrame(rows, MESSAGE_TABLE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/in/{i}")
        feed = (spark.readStream.schema(MESSAGE_TABLE_SCHEMA).option("maxFilesPerTrigger", "1").parquet(f"{folder}/in/*"))
        await_queries({"watch": start(feed, f"{folder}/out", f"{folder}/checkpoint")})

    deliver(batches[:restart_after], 0)
    deliver(batches[restart_after:], restart_after)
    return f"{folder}/out"


def _cut(rows, seed):
    """The messages in another order, as if partitions were read one after another, in three batches."""
    rows = sorted(rows, key=lambda r: (r[0] * (-1) ** seed, r[1]))
    return [rows[i::3] for i in range(3)] if seed else [rows[i * len(rows) // 3:(i + 1) * len(rows) // 3] for i in range(3)]


@pytest.mark.parametrize("seed", [0, 1])
def test_bursts(spark, seed):
    random.seed(4)
    times = {zone: [DAY + timedelta(minutes=random.randrange(1500)) for _ in range(60)] for zone in (1, 2)}
    # Exactly half an hour apart still belongs; the trip between the two halves arrives in any batch.
    times[3] = [DAY + timedelta(minutes=m) for m in (0, 30, 60, 91, 120, 150)]
    times[4] = [dt(2090, 1, 1)] * 3
    payloads = [_payload(zone, t, fleet=i) for zone, own in times.items() for i, t in enumerate(own)]
    others = [_payload(3, DAY + timedelta(minutes=75), fare=-1.0), _payload(3, None), b"{}", None]
    rows = [(i % 2, i, p, DAY) for i, p in enumerate(payloads + payloads[:50] + others)]

    want = []
    for zone, own in times.items():
        run = []
        for t in [*sorted(own), dt.max]:
            if run and t - run[-1] > timedelta(minutes=30):
                want += [(zone, run[0], run[-1], len(run))] if len(run) >= 3 else []
                run = []
            run.append(t)
    out = _run(spark, _cut(rows, seed), lambda feed, out, checkpoint: zone_activity.start_burst_report(
        feed, out, checkpoint, ONCE, 2), restart_after=2)
    assert sorted(map(tuple, spark.read.parquet(out).collect())) == sorted(want)


@pytest.mark.parametrize("seed", [0, 1])
def test_silences_and_their_alerts(spark, seed):
    hours = {1: [0, 24, 48.01, 80], 2: [0, 60, 61, 90], 3: [99], 4: [75.9]}
    rows = [(i % 2, i, _payload(zone, DAY), DAY + timedelta(hours=h))
            for i, (zone, h) in enumerate((z, h) for z, own in hours.items() for h in own)]
    rows += [(0, 50, None, DAY + timedelta(hours=100)), (0, 51, _payload(2, DAY, fare=0.0), DAY + timedelta(hours=30))]
    at = lambda h: None if h is None else DAY + timedelta(hours=h)
    want = [(1, 24, 48.01), (1, 48.01, 80), (2, 0, 60), (2, 61, 90), (4, 75.9, None)]
    out = _run(spark, _cut(rows, seed), lambda feed, out, checkpoint: zone_activity.start_silence_watch(
        feed, out, checkpoint, ONCE, state_partitions=2), restart_after=1)
    silences = [tuple(r) for r in spark.read.parquet(f"{out}/silences").collect()]
    assert sorted(silences, key=str) == sorted([(z, at(a), at(b)) for z, a, b in want], key=str)
    alerts = [(r.location_id, r.silent_since) for r in spark.read.parquet(f"{out}/alerts").collect()]
    assert len(alerts) == len(set(alerts)) and set(alerts) >= {s[:2] for s in silences}


@pytest.mark.parametrize("wait", [await_queries, run_until_any_stops])
def test_all_outputs_stop_when_one_fails(spark, wait):
    def fail(batch, _id):
        raise ValueError("disk full")

    def start(write):
        ticks = spark.readStream.format("rate").load()
        return ticks.writeStream.foreachBatch(write).option("checkpointLocation", tempfile.mkdtemp()).start()

    queries = {"sound": start(lambda batch, _id: None), "broken": start(fail)}
    with pytest.raises(RuntimeError, match="disk full"):
        wait(queries)
    assert not any(q.isActive for q in queries.values())
