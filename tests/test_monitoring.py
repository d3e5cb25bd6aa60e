"""Payload drift, request sessions and alert clusters, against plain-Python versions; jobs on empty tables."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from reliefmatch import schemas as S
from reliefmatch.operators.sessions import sessions
from reliefmatch.plans import feeds, live, serving
from reliefmatch.sources.tables import TABLE_SCHEMAS
from reliefmatch.streaming import ingest

from conftest import data_dir
from model import KEYS, decode

FEEDS = {"affected": "affected_feed", "volunteer": "volunteer_feed"}


def _deliveries(folder):
    for side, table in FEEDS.items():
        for m in pq.read_table(f"{folder}/{table}.parquet").to_pylist():
            yield side, m["msg_id"], m["arrival_ts"].replace(tzinfo=None), m["value"]


def _drift(folder):
    found = {}
    for side, _, at, value in _deliveries(folder):
        try:
            payload = json.loads(value.decode("utf-8"), parse_constant=lambda c: int(c))
        except ValueError:
            continue
        for field, v in payload.items() if isinstance(payload, dict) else ():
            kind = {str: "text", bool: "boolean", type(None): "null", dict: "object", list: "array"}.get(type(v), "number")
            expected = next((k for k, known in feeds.EXPECTED_FIELDS.items() if field in known), None)
            if expected is None or kind not in ("null", expected):
                n, first = found.get((at.date(), side, field, kind, expected), (0, at))
                found[at.date(), side, field, kind, expected] = (n + 1, min(first, at))
    return found


def test_payload_drift_on_odd_tables(spark):
    got = {tuple(r[:5]): tuple(r[5:]) for r in feeds.payload_drift(spark, data_dir("odd")).collect()}
    want = _drift(data_dir("odd"))
    assert len(want) > 3 and got == want


def test_payload_drift_of_made_up_payloads(spark, scratch):
    payloads = ['{"City": 1, "city": 2, "city": "x", "latitude": null, "new": null}', '{"new": {"a": 1}, "phone": [1], "processed": true}',
                '{"a": 1, "a": "text", "name": 1e400}', '{"x": 1} 2', '[{"x": 1}]', "{}", "null", "", '{"x": 1}, {"x": 2}', "{'x': 1}",
                '{"": 1.5, "é\\n": "1"}', '{"k": "]"}']
    rows = [(i, dt.datetime(2026, 10, 28, 23, 59), p.encode()) for i, p in enumerate(payloads)] + [
        (99, dt.datetime(2026, 10, 29), b'{"y": "\xff"}'), (100, dt.datetime(2026, 10, 29), None)]
    spark.createDataFrame(rows, S.FEED).write.parquet(f"{scratch}/affected_feed.parquet")
    spark.createDataFrame([], S.FEED).write.parquet(f"{scratch}/volunteer_feed.parquet")
    got = sorted(tuple(r[2:6]) for r in feeds.payload_drift(spark, scratch).collect() if r.field != "name")
    assert got == sorted([("City", "number", None, 1), ("new", "null", None, 1), ("new", "object", None, 1),
                          ("phone", "array", "text", 1), ("processed", "boolean", "number", 1), ("a", "text", None, 1),
                          ("", "number", None, 1), ("é\n", "text", None, 1), ("k", "text", None, 1)])


def _sessions(messages, gap=420):
    """``messages``: (side, phone, time, key) of each message once."""
    by_phone, found = defaultdict(list), []
    for side, phone, at, key in messages:
        if phone:
            by_phone[side, phone].append((at, key))
    for (side, phone), sent in by_phone.items():
        runs = []
        for at, key in sorted(sent):
            if not runs or at - runs[-1][-1][0] >= dt.timedelta(seconds=gap):
                runs.append([])
            runs[-1].append((at, key))
        found += [(side, phone, r[0][0], r[-1][0], len(r), len({key for _, key in r})) for r in runs]
    return sorted(found)


def _messages(folder):
    found = {}
    for side, msg_id, at, value in _deliveries(folder):
        reason, rec = decode(side, value)
        if reason is None:
            found[side, msg_id] = (side, rec["phone"], at, tuple(rec[k] for k in KEYS))
    return found.values()


def test_request_sessions_on_odd_tables(spark):
    want = _sessions(_messages(data_dir("odd")))
    assert max(s[4] for s in want) > 1
    assert sorted(map(tuple, feeds.request_sessions(spark, data_dir("odd")).collect())) == want


MESSAGE = "side string, phone string, arrival_ts timestamp, city string, necessity string, disponibility string"


def test_sessions_at_the_gap(spark):
    start, rng = dt.datetime(2026, 10, 28), random.Random(3)
    exact = [0, 419.999999, 839.999999, 1260, 1680, 1680, 2099]
    sent = [("affected", "1", start + dt.timedelta(seconds=s), ("a", "b", "c")) for s in exact]
    sent += [("volunteer", str(rng.randrange(3)), start + dt.timedelta(seconds=rng.randrange(60_000)), (rng.choice("ab"), "b", "c"))
             for _ in range(900)]
    rows = spark.createDataFrame([(*m[:3], *m[3]) for m in sent + [("affected", None, start, ("a", "b", "c"))]], MESSAGE)
    assert sorted(map(tuple, sessions(rows, 420).collect())) == _sessions(sent)


def test_streamed_sessions_equal_stored_ones(spark, scratch):
    """Made-up feeds read in three parts with restarts between them."""
    rng, start = random.Random(8), dt.datetime(2026, 10, 28)
    payload = {"city": "albal", "necessity": "palas", "disponibility": "morning"}
    sent = [(i, start + dt.timedelta(seconds=20 * i + rng.randrange(30)), json.dumps(payload | {"phone": str(rng.randrange(12))}).encode())
            for i in range(1500)]
    last = (9999, start + dt.timedelta(days=1), json.dumps(payload | {"phone": "last"}).encode())
    parts = [sent[:500] + sent[:40], sent[490:1000], sent[1000:] + [last], [(10_000, *last[1:])]]
    os.makedirs(f"{scratch}/volunteer")
    spark.createDataFrame([], S.FEED).write.parquet(f"{scratch}/volunteer/empty")
    for part in parts:
        spark.createDataFrame(part, S.FEED).coalesce(1).write.mode("append").parquet(f"{scratch}/affected")
        out = ingest.run_stream_sessions(spark, f"{scratch}/affected", f"{scratch}/volunteer/empty", f"{scratch}/out",
                                         f"{scratch}/ck", 420)
    got = sorted(map(tuple, spark.read.parquet(out).collect()))
    assert got == _sessions([("affected", json.loads(v)["phone"], at, tuple(payload.values())) for _, at, v in sent])


def _clusters(points):
    cells = defaultdict(list)
    for lat, lon in points:
        if lat is not None and lon is not None and abs(lat) <= 90 and abs(lon) <= 180:
            cells[math.floor(lat * 100), math.floor(lon * 100)].append((lat, lon))
    left, found = set(cells), []
    for first in sorted(cells):
        if first in left:
            group, todo = [], [first]
            left.remove(first)
            while todo:
                cell = todo.pop()
                group.append(cell)
                near = {(cell[0] + i, cell[1] + j) for i in (-1, 0, 1) for j in (-1, 0, 1)} & left
                left -= near
                todo += near
            inside = [p for c in group for p in cells[c]]
            found.append((*first, len(group), len(inside), *(round(math.fsum(p[i] for p in inside) / len(inside), 9) for i in (0, 1))))
    return found


def _found(df):
    return sorted((*r[:4], round(r[4], 9), round(r[5], 9)) for r in df.collect())


def test_alert_clusters(spark, scratch):
    table = pq.read_table(f"{data_dir('odd')}/expired_log.parquet").to_pylist()
    want = _clusters([(r["affected_latitude"], r["affected_longitude"]) for r in table])
    assert _found(serving.alert_clusters(spark, data_dir("odd"))) == want
    # a long chain of touching corners, the edges of the map, and values outside it
    points = [(i / 100 + 0.005, -i / 100 - 0.005) for i in range(150)] + [
        (90.0, 180.0), (90.0, -180.0), (-90.0, -180.0), (-90.0, 180.0), (91.0, 0.0), (None, 1.0), (45.0, 45.0), (45.0, 45.0)]
    rows = [("affected", *[None] * 9, lat, lon) for lat, lon in points]
    spark.createDataFrame(rows, S.UNMATCHED).write.parquet(f"{scratch}/expired_log.parquet")
    got = _found(serving.alert_clusters(spark, scratch))
    assert got == _clusters(points) and max(r[2] for r in got) == 150


@pytest.mark.parametrize("job", [live.live_matching, live.stream_late_rows, feeds.need_classifier, feeds.payload_drift,
                                 feeds.request_sessions, serving.alert_clusters, live.stream_match], ids=lambda f: f.__name__)
def test_empty_tables_give_empty_results(spark, scratch, job):
    for name, schema in TABLE_SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{scratch}/{name}.parquet")
    assert job(spark, scratch).count() == 0
