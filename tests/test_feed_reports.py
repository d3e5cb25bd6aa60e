"""Feed, registration and result-table reports on the odd tables, against plain-Python versions."""

from __future__ import annotations

import unicodedata
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from reliefmatch.plans import feeds, places, registration, serving

from conftest import data_dir
from model import decode as model_decode

SCALE = "odd"


def _table(name):
    return pq.read_table(f"{data_dir(SCALE)}/{name}.parquet").to_pylist()


@pytest.fixture(scope="module")
def feed_rows():
    rows = []
    for side in ("affected", "volunteer"):
        for r in _table(f"{side}_feed"):
            reason, rec = model_decode(side, r["value"])
            rows.append({"side": side, **r, "reason": reason, "rec": rec})
    return rows


def test_quarantine_and_hourly(spark, feed_rows):
    per_side = Counter(r["side"] for r in feed_rows)
    want = defaultdict(list)
    for r in feed_rows:
        if r["reason"]:
            want[(r["side"], r["reason"])].append(r)
    got = {(r.side, r.reason): r for r in feeds.quarantine_summary(spark, data_dir(SCALE)).collect()}
    assert set(got) == set(want)
    for k, rows in want.items():
        g = got[k]
        assert g.rows == len(rows) and g.distinct_msg_ids == len({r["msg_id"] for r in rows})
        assert abs(g.share - len(rows) / per_side[k[0]]) < 1e-12
    hours = defaultdict(lambda: [0, 0, 0, set()])
    for r in feed_rows:
        h = hours[(r["arrival_ts"].replace(minute=0, second=0, microsecond=0, tzinfo=None), r["side"])]
        h[0] += 1
        if r["reason"]:
            h[2] += 1
        else:
            h[1] += 1
            if r["rec"]["phone"]:
                h[3].add(r["rec"]["phone"])
    got = feeds.hourly_arrivals(spark, data_dir(SCALE)).collect()
    assert len(got) == len(hours)
    for g in got:
        h = hours[(g.hour, g.side)]
        assert (g.rows, g.valid, g.rejected, g.distinct_phones) == (h[0], h[1], h[2], len(h[3]))


def test_redeliveries(spark, feed_rows):
    groups = defaultdict(list)
    for r in feed_rows:
        groups[(r["side"], r["msg_id"])].append((r["arrival_ts"], r["value"]))
    want = {k: (len(v), len(set(v)) == 1) for k, v in groups.items() if len(v) > 1}
    got = {(r.side, r.msg_id): (r.copies, r.identical)
           for r in feeds.redelivered_messages(spark, data_dir(SCALE)).collect()}
    assert got == want


def test_key_reports(spark, feed_rows):
    recs = [(r["side"], r["rec"]) for r in feed_rows if r["rec"]]
    keys = Counter((rec["city"], rec["necessity"], rec["disponibility"]) for _, rec in recs)
    total = sum(keys.values())
    ranked = sorted(keys.items(), key=lambda kv: (-kv[1], kv[0][0].encode(), kv[0][1].encode(), kv[0][2].encode()))
    got = feeds.hot_keys(spark, data_dir(SCALE)).orderBy("rank").collect()
    assert [(g.city, g.necessity, g.disponibility, g.records) for g in got] == \
        [(*k, n) for k, n in ranked[:10]]
    assert all(abs(g.share - g.records / total) < 1e-12 for g in got)
    audit = Counter()
    for side, rec in recs:
        for field in ("city", "necessity", "disponibility"):
            audit[(field, rec[field], side)] += 1
    for g in feeds.vocabulary_audit(spark, data_dir(SCALE)).collect():
        a, v = audit[(g.field, g.value, "affected")], audit[(g.field, g.value, "volunteer")]
        assert (g.affected_records, g.volunteer_records, g.one_sided) == (a, v, a == 0 or v == 0)


def test_place_coverage_and_positions(spark, feed_rows):
    centres = {p["city"]: (p["latitude"], p["longitude"]) for p in _table("places")}
    cities = Counter((rec["city"], side) for side, rec in ((r["side"], r["rec"]) for r in feed_rows if r["rec"]))
    for g in places.place_coverage(spark, data_dir(SCALE)).collect():
        assert g.records == cities[(g.city, "affected")] + cities[(g.city, "volunteer")]
        assert g.affected_records == cities[(g.city, "affected")]
        assert g.in_places == (g.city in centres)
        assert g.failed_geocode == (centres.get(g.city) == (0.0, 0.0))
    sources = Counter(r.coord_source for r in places.city_coordinates(spark, data_dir(SCALE)).collect())
    want = Counter()
    for r in feed_rows:
        rec = r["rec"]
        if rec:
            want["payload" if rec["latitude"] is not None and rec["longitude"] is not None
                 else "places" if rec["city"] in centres else "default"] += 1
    assert sources == want


def _strip(s):
    return s.strip() if s is not None else None


def test_registration_jobs(spark):
    regs = _table("registrations")
    got = {r.reg_id: r.name_folded for r in registration.fold_names(spark, data_dir(SCALE)).collect()}
    for r in regs:
        name = r["name"]
        if name is None:
            assert got[r["reg_id"]] is None
            continue
        want = "".join(
            (unicodedata.normalize("NFD", ch)[0]
             if unicodedata.normalize("NFD", ch)[0].isascii() and unicodedata.normalize("NFD", ch)[0].isalpha()
             and all(unicodedata.combining(m) for m in unicodedata.normalize("NFD", ch)[1:]) else ch)
            for ch in name)
        want = "".join(ch for ch in want if not 0x300 <= ord(ch) <= 0x36F)
        assert got[r["reg_id"]] == want, name
    accepted = {r.reg_id for r in registration.validate_registrations(spark, data_dir(SCALE)).collect() if r.accepted}
    phones = defaultdict(list)
    for r in regs:
        if r["reg_id"] in accepted:
            phones[_strip(r["phone"])].append(r)
    want = {p: (len(rs), sum(r["user_type"] == "Afectado" for r in rs), sum(r["user_type"] == "Voluntario" for r in rs),
                len({r["necessity"] for r in rs})) for p, rs in phones.items() if len(rs) > 1}
    got = {r.phone: (r.registrations, r.as_affected, r.as_volunteer, r.distinct_needs)
           for r in registration.repeat_registrants(spark, data_dir(SCALE)).collect()}
    assert got == want


def test_phone_history_and_form_alerts(spark):
    m, e = _table("match_log"), _table("expired_log")
    hist = defaultdict(lambda: [0, 0, 0, 0, set()])
    for r in m:
        key = (r["city"], r["necessity"], r["disponibility"])
        for i, p in ((0, r["affected_phone"]), (1, r["volunteer_phone"])):
            if p:
                hist[p][i] += 1
                hist[p][4].add(key)
    for r in e:
        if r["phone"]:
            hist[r["phone"]][2 if r["type"] == "affected" else 3] += r["type"] in ("affected", "volunteer")
            hist[r["phone"]][4].add((r["city"], r["necessity"], r["disponibility"]))
    got = {r.phone: (r.pairs_as_affected, r.pairs_as_volunteer, r.expired_as_affected, r.expired_as_volunteer,
                     r.distinct_keys) for r in serving.phone_history(spark, data_dir(SCALE)).collect()}
    assert got == {p: (*h[:4], len(h[4])) for p, h in hist.items()}
    centres = {p["city"]: (p["latitude"], p["longitude"]) for p in _table("places")}
    rows = serving.geolocate_form_alerts(spark, data_dir(SCALE)).collect()
    assert len(rows) == sum(r["type"] == "affected" for r in e)
    for g in rows:
        if g.coord_source == "places":
            assert (g.affected_latitude, g.affected_longitude) == centres[g.city.strip().lower()]
        elif g.coord_source == "default":
            assert (g.affected_latitude, g.affected_longitude) == (0.0, 0.0)


def test_retry_inflow(spark, feed_rows):
    want = defaultdict(Counter)
    for r in feed_rows:
        rec = r["rec"]
        if rec:
            key = (r["arrival_ts"].date(), rec["city"], rec["necessity"], rec["disponibility"])
            kind = "retried" if rec["processed"] > 0 else "fresh"
            want[key][kind] += 1
            if kind == "retried":
                want[key][r["side"]] += 1
    got = feeds.retry_inflow(spark, data_dir(SCALE)).collect()
    assert len(got) == len(want)
    for g in got:
        c = want[(g.day, g.city, g.necessity, g.disponibility)]
        assert (g.fresh_records, g.retried_records, g.retried_affected, g.retried_volunteers) == (
            c["fresh"], c["retried"], c["affected"], c["volunteer"])
