"""Payload decoding: edge cases, agreement with a plain JSON model, and the encode/decode law."""

from __future__ import annotations

import datetime as dt
import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reliefmatch import schemas as S
from reliefmatch.operators.decode import decode_feeds, encode_records, records_of, rejects_of

from conftest import data_dir
from model import decode as model_decode

T0 = dt.datetime(2026, 10, 28, tzinfo=dt.timezone.utc)

GOOD = {"affected_id": "affected_1", "timestamp": "2026-10-28T00:00:01Z", "name": "Ana", "phone": "+34-600000001",
        "category": "suministros", "message": "agua", "necessity": "comida_bebida", "city": "albal",
        "disponibility": "morning", "latitude": 39.4, "longitude": -0.4, "processed": 0}

# Payloads made up for the test; several are deliberately corrupted.
CASES = [
    ("good", json.dumps(GOOD).encode()),
    ("bad utf8", b'{"city": "\xff"}'),
    ("bad syntax", b"{bad"),
    ("array", b"[1]"),
    ("bare null", b"null"),
    ("empty", b""),
    ("truncated", json.dumps(GOOD).encode()[:40]),
    ("city missing", json.dumps({k: v for k, v in GOOD.items() if k != "city"}).encode()),
    ("necessity null", json.dumps({**GOOD, "necessity": None}).encode()),
    ("slot number", json.dumps({**GOOD, "disponibility": 3}).encode()),
    ("coordinate text", json.dumps({**GOOD, "latitude": "39.4"}).encode()),
    ("processed text", json.dumps({**GOOD, "processed": "2"}).encode()),
    ("processed float", json.dumps({**GOOD, "processed": 2.5}).encode()),
    ("processed null", json.dumps({**GOOD, "processed": None}).encode()),
    ("name object", json.dumps({**GOOD, "name": {"first": "Ana"}}).encode()),
    ("message array", json.dumps({**GOOD, "message": ["a"]}).encode()),
    ("message absent", json.dumps({k: v for k, v in GOOD.items() if k != "message"}).encode()),
    ("message null", json.dumps({**GOOD, "message": None}).encode()),
    ("phone number", json.dumps({**GOOD, "phone": 600000001}).encode()),
    ("unknown key", json.dumps({**GOOD, "source": "batch-import"}).encode()),
    ("escaped", json.dumps({**GOOD, "name": "Íñigo Muñoz"}, ensure_ascii=True).encode()),
    ("raw utf8", json.dumps({**GOOD, "name": "Íñigo Muñoz"}, ensure_ascii=False).encode()),
    ("repeated key", b'{"city": "a", "city": "albal", "necessity": "x", "disponibility": "tarde"}'),
    ("trailing text", json.dumps(GOOD).encode() + b" x"),
    ("two objects", json.dumps(GOOD).encode() + json.dumps(GOOD).encode()),
    ("two objects with comma", json.dumps(GOOD).encode() + b"," + json.dumps(GOOD).encode()),
    ("closes the wrapper early", json.dumps(GOOD).encode() + b"],[" + json.dumps(GOOD).encode()),
    ("closes the wrapper at the end", json.dumps(GOOD).encode() + b"]"),
    ("bracket inside text", json.dumps({**GOOD, "message": "a] b [c"}).encode()),
    ("padded", b"  \n" + json.dumps(GOOD).encode() + b"\t "),
    ("empty object", b"{}"),
    ("bare string", b'"albal"'),
    ("form record", json.dumps({"name": "Ana", "phone": "+34 6", "category": "supplies", "necessity": "food_drinks",
                                "city": "Albal", "disponibility": "manana", "message": None}).encode()),
]


def _feed(spark, cases, side="affected"):
    rows = [(side, i, T0 + dt.timedelta(seconds=i), v) for i, (_, v) in enumerate(cases)]
    return spark.createDataFrame(rows, "side string, msg_id bigint, arrival_ts timestamp, value binary")


def _compare(spark, feed_rows):
    """Spark's decode of ``feed_rows`` against the model, row by row."""
    df = spark.createDataFrame(feed_rows, "side string, msg_id bigint, arrival_ts timestamp, value binary")
    decoded = decode_feeds(df)
    got_rej = {(r.side, r.msg_id, r.arrival_ts): r.reason for r in rejects_of(decoded).collect()}
    got_rec = {(r.side, r.msg_id, r.arrival_ts): r.asDict() for r in records_of(decoded).collect()}
    assert len(got_rej) + len(got_rec) == len({(s, m, t) for s, m, t, _ in feed_rows})
    for side, msg_id, ts, value in feed_rows:
        reason, rec = model_decode(side, value)
        k = (side, msg_id, ts.replace(tzinfo=None) if ts.tzinfo else ts)
        if reason:
            assert got_rej.get(k) == reason, (value, got_rej.get(k), reason)
        else:
            got = got_rec[k]
            for field, want in rec.items():
                assert got[field] == want, (value, field, got[field], want)


def test_edge_cases_match_model(spark):
    _compare(spark, [("affected", i, (T0 + dt.timedelta(seconds=i)).replace(tzinfo=None), v)
                     for i, (_, v) in enumerate(CASES)])


def test_absent_and_null_text_stay_apart(spark):
    recs = {r.msg_id: r for r in records_of(decode_feeds(_feed(spark, CASES))).collect()}
    names = [c for c, _ in CASES]
    assert recs[names.index("message absent")].message == ""
    assert recs[names.index("message null")].message is None
    assert recs[names.index("processed null")].processed == 0
    assert recs[names.index("phone number")].phone == "600000001"
    assert recs[names.index("repeated key")].city == "albal"
    assert recs[names.index("escaped")].name == "Íñigo Muñoz" == recs[names.index("raw utf8")].name
    assert recs[names.index("good")].record_id == "affected_1"
    assert recs[names.index("form record")].record_id is None


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_stored_feeds_match_model(spark, scale):
    rows = []
    for side, table in (("affected", "affected_feed"), ("volunteer", "volunteer_feed")):
        for r in pq.read_table(f"{data_dir(scale)}/{table}.parquet").to_pylist():
            rows.append((side, r["msg_id"], r["arrival_ts"].replace(tzinfo=None), r["value"]))
    _compare(spark, rows)


def test_encode_then_decode_gives_same_fields(spark):
    recs = records_of(decode_feeds(_feed(spark, CASES)))
    enc = encode_records(recs)
    again = records_of(decode_feeds(
        enc.join(recs.select("side", "msg_id", "arrival_ts"), ["side", "msg_id"])
        .select("side", "msg_id", "arrival_ts", F.col("payload").cast("binary").alias("value"))))
    cols = [c for c in S.RECORD_COLUMNS]
    assert sorted(map(tuple, recs.select(*cols).collect()), key=str) == \
        sorted(map(tuple, again.select(*cols).collect()), key=str)
    # explicit nulls are written, not dropped
    payloads = {r.msg_id: json.loads(r.payload) for r in enc.collect()}
    null_case = [c for c, _ in CASES].index("message null")
    assert "message" in payloads[null_case] and payloads[null_case]["message"] is None
    assert payloads[null_case]["type"] == "affected"


def test_only_standard_json_and_numbers_as_written(spark):
    """Payloads made up for the test."""
    key = '"city":"a","necessity":"b","disponibility":"c"'
    cases = {
        "{'city':'a','necessity':'b','disponibility':'c'}": ("bad_json", None),
        f'{{{key},"latitude":NaN}}': ("bad_json", None), f'{{{key},"latitude":+INF}}': ("bad_json", None),
        f'{{{key},"longitude":Infinity}}': ("bad_json", None),
        f'{{{key},"phone":12.50}}': (None, "12.50"), f'{{{key},"phone":1e3}}': (None, "1e3"),
        f'{{{key},"phone":{"1234567890" * 4}}}': (None, "1234567890" * 4),
        f'{{{key},"phone":7.10,"message":"\\"phone\\": 8"}}': (None, "7.10"),
        f'{{"phone":1.0,{key},"phone":2.0}}': (None, "2.0"), f'{{{key},"phone":true}}': (None, "true"),
    }
    rows = [(i, "affected", None, text.encode()) for i, text in enumerate(cases)]
    feeds = spark.createDataFrame(rows, "msg_id long, side string, arrival_ts timestamp, value binary")
    got = {r.msg_id: (r.reason, None if r.reason else r.phone) for r in decode_feeds(feeds).collect()}
    assert list(got[i] for i in sorted(got)) == list(cases.values())
