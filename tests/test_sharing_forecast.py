"""Shareable copies of the result tables and demand forecasts, against plain-Python versions."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from reliefmatch.operators.sharing import coded
from reliefmatch.plans import feeds, serving
from reliefmatch.sources.tables import TABLE_SCHEMAS

from conftest import data_dir
from model import decode

HOUR = dt.timedelta(hours=1)


def _hourly(folder):
    seen = {}
    for m in pq.read_table(f"{folder}/affected_feed.parquet").to_pylist():
        record = decode("affected", m["value"])[1]
        if record:
            hour = m["arrival_ts"].replace(tzinfo=None, minute=0, second=0, microsecond=0)
            seen[m["msg_id"]] = (hour, record["city"], record["necessity"])
    return Counter(seen.values())


def _forecast(counts):
    """Every hour anew, from nothing but the hours before it."""
    hours = sorted({hour for hour, *_ in counts})
    rows = {}
    for i, hour in enumerate([*hours, hours[-1] + HOUR]):
        earlier = defaultdict(int)
        for (h, *pair), n in counts.items():
            if h < hour:
                earlier[tuple(pair)] += n
        for pair, n in earlier.items():
            rows[hour, *pair] = (n / i, counts.get((hour, *pair), 0) if i < len(hours) else None)
    return rows


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_demand_forecast(spark, scale):
    got = feeds.demand_forecast(spark, data_dir(scale)).collect()
    want = _forecast(_hourly(data_dir(scale)))
    assert len(got) == len(want)
    for r in got:
        expected, actual = want[r.hour, r.city, r.necessity]
        assert r.expected == pytest.approx(expected) and r.actual == actual


def _cell(degrees, limit):
    return math.floor(degrees * 100) if degrees is not None and abs(degrees) <= limit else None


def test_shareable_results(spark):
    folder = data_dir("odd")
    match_log, expired_log = (pq.read_table(f"{folder}/{t}.parquet").to_pylist() for t in ("match_log", "expired_log"))
    shared = serving.shareable_results(spark, folder, secret="one").collect()
    phones = {p for r in match_log for p in (r["affected_phone"], r["volunteer_phone"])} | {r["phone"] for r in expired_log}
    by_phone = dict(_codes(spark, sorted(phones - {None, ""}), "one"))
    assert len(set(by_phone.values())) == len(by_phone)
    want = Counter(("match_log", None, r["city"], r["necessity"], r["disponibility"], by_phone.get(r["affected_phone"]),
                    by_phone.get(r["volunteer_phone"]), None, _cell(r["affected_latitude"], 90),
                    _cell(r["affected_longitude"], 180)) for r in match_log)
    want += Counter(("expired_log", r["type"], r["city"], r["necessity"], r["disponibility"], None, None,
                     by_phone.get(r["phone"]), _cell(r["affected_latitude"], 90), _cell(r["affected_longitude"], 180))
                    for r in expired_log)
    assert Counter(map(tuple, shared)) == want
    assert not set(by_phone.values()) & {c for _, c in _codes(spark, list(by_phone), "another")}


def _codes(spark, phones, secret):
    rows = spark.createDataFrame([(p,) for p in phones], "phone string")
    return [tuple(r) for r in rows.select("phone", coded(rows.phone, secret)).collect()]


def test_sharing_needs_a_secret_and_hides_it(spark):
    with pytest.raises(ValueError, match="secret"):
        serving.shareable_results(spark, data_dir("odd"))
    shared = serving.shareable_results(spark, data_dir("odd"), secret="made-up-secret")
    assert "made-up-secret" not in shared._jdf.queryExecution().toString()


def test_empty_tables(spark, scratch):
    for name, schema in TABLE_SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{scratch}/{name}.parquet")
    assert feeds.demand_forecast(spark, scratch).count() == 0
    assert serving.shareable_results(spark, scratch, secret="one").count() == 0
