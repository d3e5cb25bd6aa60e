"""Matching with retries: hand-made histories, a property test against the window model, and stored feeds."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reliefmatch.operators import retry, rounds
from reliefmatch.plans import feeds

from conftest import data_dir
from model import replay as model_replay

EPOCH = dt.datetime(2026, 10, 28)
KEY = ("albal", "palas", "morning")
SCHEMA = ("msg_id bigint, side string, arrival_ts timestamp, name string, phone string, latitude double, "
          "longitude double, city string, necessity string, disponibility string, processed bigint")


def _records(spark, arrivals, key=KEY):
    """``arrivals``: (label, window, processed) with labels like 'A1' / 'V2'."""
    rows = []
    for i, (label, w, p) in enumerate(arrivals):
        side = "affected" if label[0] == "A" else "volunteer"
        ts = EPOCH + dt.timedelta(seconds=60 * w + 1 + (i % 50))
        rows.append((i, side, ts, label, None, None, None, *key, p))
    return spark.createDataFrame(rows, SCHEMA)


def _outcome(spark, arrivals, max_attempts=7):
    o = retry.replay_outcomes(_records(spark, arrivals), max_attempts=max_attempts)
    base = o.agg(F.min("w")).first()[0] - min(w for _, w, _ in arrivals)
    labels = {i: a[0] for i, a in enumerate(arrivals)}
    pairs = retry.replay_pairs(o).collect()
    first = dt.datetime(2026, 10, 28)
    got_pairs = sorted(f"{labels[p.affected_msg_id]}-{labels[p.volunteer_msg_id]}"
                       f"@{int((p.window_start - first).total_seconds() // 60)}" for p in pairs)
    expired = sorted(f"{labels[r.msg_id]}@{r.outcome_w - base}" for r in o.where("outcome = 'expired'").collect())
    return got_pairs, expired


# One key, seven attempts: (arrivals, expected pairs, expected expiries).
CASES = {
    "same window": ([("A1", 0, 0), ("V1", 0, 0)], ["A1-V1@0"], []),
    "cross product": ([("A1", 0, 0), ("A2", 0, 0), ("V1", 0, 0), ("V2", 0, 0)],
                      ["A1-V1@0", "A1-V2@0", "A2-V1@0", "A2-V2@0"], []),
    "lone affected": ([("A1", 0, 0)], [], ["A1@6"]),
    "lone volunteer": ([("V1", 0, 0)], [], ["V1@6"]),
    "seventh attempt": ([("A1", 0, 0), ("V1", 6, 0)], ["A1-V1@6"], []),
    "one window too late": ([("A1", 0, 0), ("V1", 7, 0)], [], ["A1@6", "V1@13"]),
    "a match consumes": ([("A1", 0, 0), ("V1", 1, 0), ("A2", 2, 0)], ["A1-V1@1"], ["A2@8"]),
    "alternating sides": ([("A1", 0, 0), ("V1", 1, 0), ("A2", 2, 0), ("V2", 3, 0)], ["A1-V1@1", "A2-V2@3"], []),
    "pool builds up": ([("A1", 0, 0), ("A2", 1, 0), ("V1", 2, 0)], ["A1-V1@2", "A2-V1@2"], []),
    "part of the pool expires": ([("A1", 0, 0), ("A2", 5, 0), ("V1", 8, 0)], ["A2-V1@8"], ["A1@6"]),
    "both sides join a pool": ([("A1", 0, 0), ("A2", 1, 0), ("V1", 1, 0), ("V2", 2, 0)],
                               ["A1-V1@1", "A2-V1@1"], ["V2@8"]),
    "republished record": ([("A1", 0, 6)], [], ["A1@0"]),
    "prior attempts shorten life": ([("A1", 0, 4), ("V1", 3, 0)], [], ["A1@2", "V1@9"]),
    "older record still live": ([("A1", 0, 0), ("A2", 1, 6), ("V1", 3, 0)], ["A1-V1@3"], ["A2@1"]),
}


def test_hand_made_histories(spark):
    for name, (arrivals, pairs, expired) in CASES.items():
        got_pairs, got_expired = _outcome(spark, arrivals)
        assert (got_pairs, got_expired) == (sorted(pairs), sorted(expired)), name


def test_expired_processed_counts(spark):
    o = retry.replay_outcomes(_records(spark, [("A1", 0, 0), ("V1", 10, 6), ("A2", 30, 9)]))
    got = {r.msg_id: r.final_processed for r in o.where("outcome = 'expired'").collect()}
    assert got == {0: 7, 1: 7, 2: 10}


history = st.lists(st.tuples(st.sampled_from("AV"), st.integers(0, 14), st.sampled_from([0, 0, 0, 1, 3, 6, 9])),
                   min_size=1, max_size=14)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(history, st.integers(1, 8))
def test_agrees_with_window_model(spark, events, limit):
    arrivals = [(f"{s}{i}", w, p) for i, (s, w, p) in enumerate(events)]
    df = _records(spark, arrivals)
    o = retry.replay_outcomes(df, max_attempts=limit).collect()
    base = min(r.w for r in o) - min(w for _, w, _ in arrivals)
    model_in = [{"i": i, "side": "affected" if s == "A" else "volunteer", "w": w, "key": KEY, "processed": p}
                for i, (s, w, p) in enumerate(events)]
    pairs, fates = model_replay(model_in, limit)
    for r in o:
        fate = fates[r.msg_id]
        assert r.outcome == fate[0]
        assert r.outcome_w - base == fate[1]
        if r.outcome == "expired":
            assert r.final_processed == fate[2]
    got_pairs = sorted((p.affected_msg_id, p.volunteer_msg_id) for p in retry.replay_pairs(
        retry.replay_outcomes(df, max_attempts=limit)).collect())
    assert got_pairs == sorted((a, v) for _, a, v in pairs)


def test_several_limits_at_once(spark):
    """Each record comes once per limit, with the fate that a replay under that limit alone gives it."""
    arrivals = [("A1", 0, 0), ("A2", 1, 6), ("V1", 3, 0), ("A3", 5, 2), ("V2", 9, 9), ("A4", 9, 0), ("V3", 15, 1), ("A5", 30, 0)]
    df = _records(spark, arrivals)
    fate = ("msg_id", "w", "deadline", "outcome", "outcome_w", "attempts", "final_processed")
    limits = [7, 1, 12, 4]
    together = retry.replay_outcomes(df, max_attempts=limits).select("max_attempts", *fate).collect()
    alone = [(a, *r) for a in limits for r in retry.replay_outcomes(df, max_attempts=a).select(*fate).collect()]
    assert sorted(map(tuple, together)) == sorted(alone)


def test_stored_feeds_match_model(spark):
    recs = feeds.records(spark, data_dir("sf0.001"))
    o = retry.replay_outcomes(recs).select("side", "msg_id", "arrival_ts", "w", "outcome", "outcome_w",
                                           "city", "necessity", "disponibility", "processed").collect()
    model_in = [{"i": n, "side": r.side, "w": r.w, "key": (r.city, r.necessity, r.disponibility),
                 "processed": r.processed} for n, r in enumerate(o)]
    pairs, fates = model_replay(model_in)
    for n, r in enumerate(o):
        assert (r.outcome, r.outcome_w) == fates[n][:2]
    assert retry.replay_pairs(retry.replay_outcomes(recs)).count() == len(pairs)
    # every record matches once or expires once
    assert len(fates) == len(o)


def test_single_round_accounts_for_every_record(spark):
    recs = feeds.records(spark, data_dir("sf0.001"))
    total = recs.count()
    sr = rounds.single_round(rounds.with_partners(recs))
    in_pairs = sr.where("outcome = 'matched'")
    paired = (in_pairs.select(F.col("affected_msg_id").alias("m")).distinct().count()
              + in_pairs.select(F.col("volunteer_msg_id").alias("m")).distinct().count())
    lonely = sr.where("outcome != 'matched'").count()
    assert lonely + paired <= total
    assert lonely == rounds.unmatched_side(recs, "affected").count() + rounds.unmatched_side(recs, "volunteer").count()
    # one round is the replay with a single attempt
    assert sr.where("outcome = 'matched'").count() == \
        retry.replay_pairs(retry.replay_outcomes(recs, max_attempts=1)).count()
