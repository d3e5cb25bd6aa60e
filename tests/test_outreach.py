"""Visiting lists and help across town borders, against plain-Python versions."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reliefmatch.operators.outreach import dispatch, help_from_neighbours
from reliefmatch.plans import matching

from conftest import data_dir
from model import decode, replay

SIDES = {"affected": "affected_feed", "volunteer": "volunteer_feed"}


@pytest.fixture(scope="module")
def played():
    """Every usable record of the odd tables, and the pairs and fates of a window-by-window replay."""
    rows = []
    for side, table in SIDES.items():
        for m in pq.read_table(f"{data_dir('odd')}/{table}.parquet").to_pylist():
            reason, rec = decode(side, m["value"])
            if reason is None:
                key = (rec["city"], rec["necessity"], rec["disponibility"])
                rows.append({**rec, "i": len(rows), "side": side, "msg_id": m["msg_id"], "key": key,
                             "w": int(m["arrival_ts"].timestamp() // 60)})
    pairs, fates = replay(rows)
    return rows, pairs, fates


def test_dispatch_plan_on_odd_tables(spark, played):
    rows, pairs, _ = played
    allowed, volunteers = set(), defaultdict(set)
    for w, a, v in pairs:
        group = (w, *rows[a]["key"])
        allowed.add((rows[a]["msg_id"], *group, rows[a]["phone"], rows[v]["msg_id"], rows[v]["phone"]))
        volunteers[group].add(rows[v]["msg_id"])
    got = [(r[0], int(r[1].timestamp() // 60), *r[2:]) for r in matching.dispatch_plan(spark, data_dir("odd")).collect()]
    assert set(got) <= allowed
    assert sorted(r[0] for r in got) == sorted({a[0] for a in allowed})
    visits = defaultdict(Counter)
    for r in got:
        visits[r[1:5]][r[6]] += 1
    for group, made in visits.items():
        counts = [made[v] for v in volunteers[group]]
        assert max(counts) - min(counts) <= 1


FATE = ("side string, msg_id long, phone string, city string, necessity string, disponibility string, w long, "
        "outcome string, outcome_w long")


@pytest.mark.parametrize(("affected", "volunteers"), [(1, 1), (1, 40), (500, 1), (503, 40), (40, 40)])
def test_large_group_is_spread_evenly(spark, affected, volunteers):
    rows = [(side, i, f"{side}{i}", "albal", "palas", "morning", 5, "matched", 5)
            for side, n in (("affected", affected), ("volunteer", volunteers)) for i in range(n)]
    plan = dispatch(spark.createDataFrame(rows + rows[:3], FATE), visits_per_copy=7).collect()
    assert sorted(r.affected_msg_id for r in plan) == list(range(affected))
    made = Counter(r.volunteer_msg_id for r in plan)
    counts = [made[v] for v in range(volunteers)]
    assert max(counts) - min(counts) <= 1
    assert all(r.volunteer_phone == f"volunteer{r.volunteer_msg_id}" for r in plan)


def test_no_matches_give_no_visits(spark):
    nobody = spark.createDataFrame([("affected", 1, "p", "a", "n", "d", 1, "expired", 7)], FATE)
    assert dispatch(nobody).count() == 0


def _km(a, b):
    (la, lo), (lb, lp) = a, b
    h = (math.sin(math.radians(lb - la) / 2) ** 2
         + math.cos(math.radians(la)) * math.cos(math.radians(lb)) * math.sin(math.radians(lp - lo) / 2) ** 2)
    return 2 * 6371 * math.asin(math.sqrt(h))


def _neighbours(records, centres):
    """``records``: (side, msg_id, town, need, slot, first window, last window) of expired records."""
    found = []
    known = [r for r in records if r[2] in centres and centres[r[2]] != (0.0, 0.0)]
    for _, msg_id, town, need, slot, first, last in (r for r in known if r[0] == "affected"):
        met = Counter(o[2] for o in known if o[0] == "volunteer" and o[3:5] == (need, slot)
                      and o[5] <= last and first <= o[6])
        if met:
            km, nearest = min((_km(centres[town], centres[other]), other) for other in met)
            found.append((msg_id, last, town, nearest, round(km, 6), met[nearest]))
    return sorted(found)


def _answers(df):
    return sorted((r[0], int(r[1].timestamp() // 60), r[2], r[3], round(r[4], 6), r[5]) for r in df.collect())


def test_neighbour_help_on_odd_tables(spark, played):
    rows, _, fates = played
    centres = {p["city"]: (p["latitude"], p["longitude"])
               for p in pq.read_table(f"{data_dir('odd')}/places.parquet").to_pylist()}
    records = [(r["side"], r["msg_id"], r["city"].strip().lower(), *r["key"][1:], r["w"], fates[r["i"]][1])
               for r in rows if fates[r["i"]][0] == "expired"]
    want = _neighbours(records, centres)
    assert len(want) > 500
    assert _answers(matching.neighbour_help(spark, data_dir("odd"))) == want


def test_nearest_town_with_ties_and_borders(spark):
    centres = {"mid": (0.0, 10.0), "east": (0.0, 11.0), "west": (0.0, 9.0), "far": (0.0, 12.0), "twin": (0.0, 10.0),
               "lost": (0.0, 0.0)}
    expired = [("affected", 1, " Mid ", 10, 16), ("volunteer", 2, "east", 16, 22), ("volunteer", 3, "west", 4, 10),
               ("volunteer", 4, "far", 11, 12), ("volunteer", 5, "west", 3, 9), ("affected", 6, "lost", 10, 16),
               ("affected", 7, "nowhere", 10, 16), ("affected", 8, "far", 12, 12), ("volunteer", 9, "lost", 10, 16),
               ("affected", 10, "far", 30, 36), ("affected", 11, "mid", 20, 26), ("volunteer", 12, "twin", 24, 24),
               ("volunteer", 13, "mid", 26, 26), ("volunteer", 14, "mid", 20, 20)]
    rows = [(side, i, None, city, "palas", "morning", first, "expired", last) for side, i, city, first, last in expired]
    places = spark.createDataFrame([(c, *at) for c, at in centres.items()], "city string, latitude double, longitude double")
    got = _answers(help_from_neighbours(spark.createDataFrame(rows, FATE), places))
    want = _neighbours([(s, i, c.strip().lower(), "palas", "morning", f, l) for s, i, c, f, l in expired], centres)
    assert got == want
    nearest = {r[0]: (r[3], r[5]) for r in got}
    assert nearest == {1: ("east", 1), 8: ("far", 1), 11: ("mid", 2)}
    other_need = spark.createDataFrame(rows, FATE).withColumn("necessity", F.col("side"))
    assert help_from_neighbours(other_need, places).count() == 0
