"""Envelope decoding and JSON parsing of trip messages, with corrupt payloads."""

import datetime

from pyspark.sql import functions as F

from cabsight.operators import messages
from cabsight.schemas import MESSAGE_TABLE_SCHEMA

# Every payload here is made up for the test, including the deliberately corrupted ones.
GOOD = ('{"vendor_id": 1, "pickup_datetime": "1/15/2020 9:00", "dropoff_datetime": "1/15/2020 9:10", '
        '"passenger_count": 1, "trip_distance": 2.0, "rate_code_id": 1, "store_and_fwd_flag": "N", '
        '"pu_location_id": 4, "do_location_id": 7, "payment_type": 1, "fare_amount": 10.0, "extra": 0.0, '
        '"mta_tax": 0.5, "tip_amount": 2.0, "tolls_amount": 0.0, "improvement_surcharge": 0.3, '
        '"total_amount": 12.8, "congestion_surcharge": 0.0}')
TS = datetime.datetime(2020, 1, 15, 9, 0, 1)


def msgs(spark, payloads):
    rows = [(0, i, None if p is None else p.encode("utf-8") if isinstance(p, str) else p, TS)
            for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, MESSAGE_TABLE_SCHEMA)


def parsed(spark, payloads):
    out = messages.parse_messages(messages.decode_envelope(msgs(spark, payloads)), keep_status=True)
    return {r.message_offset: r for r in out.collect()}


def test_corrupt_payloads_give_rows_of_nulls(spark):
    got = parsed(spark, [GOOD, None, GOOD[:60], "not json", "[" + GOOD + "]", GOOD + " trailing", b"\xff\xfe"])
    assert got[0].parse_status == "parsed" and got[0].fare_amount == 10.0
    assert got[1].parse_status == "null_payload"
    for i in range(2, 7):
        assert got[i].parse_status == "unparseable" and got[i].vendor_id is None
        assert got[i].kafka_timestamp == TS


def test_several_objects_are_no_message(spark):
    bad = [GOOD + "],[" + GOOD, GOOD + "] {}", GOOD + "," + GOOD, GOOD + ',"b":' + GOOD, GOOD + "}{" + GOOD, GOOD + "} {}"]
    fine = GOOD[:-1] + ', "stops": [1, "],[", {"a": [2]}]}'
    got = parsed(spark, [*bad, fine])
    assert [got[i].parse_status for i in range(len(bad))] == ["unparseable"] * len(bad)
    assert got[len(bad)].fare_amount == 10.0


def test_an_inner_member_does_not_lend_its_type(spark):
    number = GOOD.replace('"pickup_datetime": "1/15/2020 9:00"', '"pickup_datetime": 12')
    text = GOOD.replace('"pickup_datetime": "1/15/2020 9:00"', '"pickup_datetime": "12"')
    got = parsed(spark, [t[:-1] + ', "x": {"pickup_datetime": %s}}' % inner for t in (number, text) for inner in ('"a"', "1")])
    assert [got[i].pickup_datetime for i in range(4)] == [None, None, "12", "12"]


def test_member_types(spark):
    quoted_num = GOOD.replace('"passenger_count": 1', '"passenger_count": "1"')
    quoted_nan = GOOD.replace('"fare_amount": 10.0', '"fare_amount": "NaN"')
    bare_nan = GOOD.replace('"fare_amount": 10.0', '"fare_amount": NaN')
    float_int = GOOD.replace('"vendor_id": 1', '"vendor_id": 1.0')
    wrong_case = GOOD.replace('"vendor_id"', '"Vendor_ID"')
    extra = GOOD[:-1] + ', "driver_note": "' + "x" * 5000 + '"}'
    number_text = GOOD.replace('"store_and_fwd_flag": "N"', '"store_and_fwd_flag": 1')
    quoted_digits = GOOD.replace('"store_and_fwd_flag": "N"', '"store_and_fwd_flag": "1"')
    object_text = GOOD.replace('"pickup_datetime": "1/15/2020 9:00"', '"pickup_datetime": {"d": 1}')
    got = parsed(spark, [quoted_num, quoted_nan, bare_nan, float_int, wrong_case, extra,
                         number_text, quoted_digits, object_text])
    assert got[0].passenger_count is None and got[0].vendor_id == 1
    assert got[1].fare_amount is None
    assert got[2].fare_amount != got[2].fare_amount
    assert got[3].vendor_id is None
    assert got[4].vendor_id is None and got[4].fare_amount == 10.0
    assert got[5].fare_amount == 10.0
    assert got[6].store_and_fwd_flag is None and got[6].fare_amount == 10.0
    assert got[7].store_and_fwd_flag == "1"
    assert got[8].pickup_datetime is None and got[8].dropoff_datetime == "1/15/2020 9:10"


def test_fates_cover_every_message(spark):
    incomplete = GOOD.replace('"fare_amount": 10.0', '"fare_amount": NaN')
    df = messages.message_fates(msgs(spark, [GOOD, GOOD, None, "{", incomplete]))
    assert {r.category: r.message_count for r in df.collect()} == {
        "null_payload": 1, "unparseable": 1, "incomplete": 1, "complete": 2}


def test_duplicate_payloads_match_brute_force(spark):
    payloads = ["a", "b", "a", None, "c", "b", "a", None]
    stamps = [TS + datetime.timedelta(seconds=s) for s in [5, 1, 3, 0, 2, 9, 4, 1]]
    rows = [(i % 2, i, None if p is None else p.encode(), t) for i, (p, t) in enumerate(zip(payloads, stamps))]
    df = spark.createDataFrame(rows, MESSAGE_TABLE_SCHEMA)
    got = {tuple(r) for r in messages.duplicate_payloads(df).collect()}
    expected = set()
    for p in set(x for x in payloads if x is not None):
        group = sorted((t, part, off) for (part, off, pl, t) in rows if pl == p.encode())
        first = group[0]
        expected |= {(part, off, first[1], first[2]) for (t, part, off) in group[1:]}
    assert got == expected


def test_json_is_parsed_once_per_row(spark):
    df = messages.parse_messages(messages.decode_envelope(msgs(spark, [GOOD])))
    df = df.filter(F.col("fare_amount").isNotNull() & F.col("vendor_id").isNotNull()
                   & F.col("total_amount").isNotNull())
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json") == 1
    fates = messages.message_fates(msgs(spark, [GOOD, None, "{"]))
    assert fates._jdf.queryExecution().executedPlan().toString().count("from_json") == 1
