"""Streaming jobs: results equal the batch jobs, also when stopped and restarted from the checkpoint."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import model
from pyspark.sql import functions as F

from reliefmatch import schemas as S
from reliefmatch.operators import retry
from reliefmatch.operators.rounds import PAIR_COLUMNS
from reliefmatch.operators.windows import window_index
from reliefmatch.plans import feeds, live, pipeline, registration, serving, vocabulary
from reliefmatch.plans import matching as batch
from reliefmatch.sources.phone_files import file_by_phone
from reliefmatch.sources.results import read_results, table_of
from reliefmatch.sources.tables import read_feeds, read_table
from reliefmatch.streaming import ingest, matching

from conftest import data_dir

PAIR_COLS = list(PAIR_COLUMNS)
EXPIRED_COLS = list(retry.UNMATCHED_OUT)


def _split_feed(spark, base, table, out, parts):
    """Copy a stored feed into ``parts`` files in stored order, one folder per feed."""
    df = spark.read.schema(S.FEED).parquet(f"{base}/{table}.parquet").withColumn(
        "__pos", F.monotonically_increasing_id())
    bounds = df.approxQuantile("__pos", [i / parts for i in range(1, parts)], 0.0)
    edges = [-1, *bounds, float("inf")]
    for i in range(parts):
        (df.where((F.col("__pos") > edges[i]) & (F.col("__pos") <= edges[i + 1])).drop("__pos")
         .coalesce(1).write.parquet(f"{out}/{table}/part={i:03d}"))
    return [f"{out}/{table}/part={i:03d}" for i in range(parts)]


def _rows(df, cols):
    return sorted(map(tuple, df.select(*cols).collect()), key=repr)


def _final_watermark(spark, base):
    """One hour below the latest arrival of any feed row, decodable or not."""
    return read_feeds(spark, base).agg(F.max(F.unix_micros("arrival_ts"))).first()[0] - 3600 * 1_000_000


def test_stream_match_equals_batch_with_restart(spark, scratch):
    base = data_dir("sf0.001")
    a_parts = _split_feed(spark, base, "affected_feed", f"{scratch}/src", 4)
    v_parts = _split_feed(spark, base, "volunteer_feed", f"{scratch}/src", 4)
    a_in, v_in = f"{scratch}/in/affected", f"{scratch}/in/volunteer"
    os.makedirs(a_in), os.makedirs(v_in)

    def publish(i):
        for src, dst in ((a_parts[i], a_in), (v_parts[i], v_in)):
            for f in os.listdir(src):
                if f.endswith(".parquet"):
                    os.link(os.path.join(src, f), os.path.join(dst, f"{i:03d}-{f}"))

    # first run sees half of the input, then the job stops; the restart sees the rest
    publish(0), publish(1)
    loc = matching.run_stream_match(spark, a_in, v_in, f"{scratch}/out", f"{scratch}/ck")
    publish(2), publish(3)
    loc = matching.run_stream_match(spark, a_in, v_in, f"{scratch}/out", f"{scratch}/ck")

    decided = spark.read.schema(matching.DECIDED).parquet(loc["decided"])
    got_pairs, got_expired = retry.replay_pairs(decided), retry.replay_expired(decided)
    assert spark.read.parquet(loc["late"]).count() == 0  # the stored order of these feeds never falls an hour behind
    # the result tables hold the same rows in their declared columns
    for name, schema, rows in (("matched", S.MATCHED, got_pairs), ("unmatched", S.UNMATCHED, got_expired)):
        stored = spark.read.parquet(loc[name])
        assert [(f.name, f.dataType) for f in stored.schema] == [(f.name, f.dataType) for f in schema]
        assert _rows(stored, schema.names) == _rows(rows, schema.names)

    recs = feeds.records(spark, base)
    final_wm_us = _final_watermark(spark, base)
    o = retry.replay_outcomes(recs)
    closed = (F.col("window_start").cast("long") + 60) * 1_000_000 <= final_wm_us
    want_pairs = retry.replay_pairs(o).where(closed)
    want_expired = retry.replay_expired(o).where(
        (F.col("expired_window_start").cast("long") + 60) * 1_000_000 <= final_wm_us)
    assert _rows(got_pairs, PAIR_COLS) == _rows(want_pairs, PAIR_COLS)
    assert _rows(got_expired, EXPIRED_COLS) == _rows(want_expired, EXPIRED_COLS)


def test_stream_decode_equals_batch(spark, scratch):
    base = data_dir("odd")
    loc = ingest.run_stream_decode(spark, f"{base}/affected_feed.parquet", f"{base}/volunteer_feed.parquet",
                                   f"{scratch}/out", f"{scratch}/ck")
    cols = list(S.RECORD_COLUMNS)
    assert _rows(spark.read.parquet(loc["records"]), cols) == _rows(feeds.records(spark, base), cols)
    rej = ["side", "msg_id", "reason"]
    assert _rows(spark.read.parquet(loc["quarantine"]), rej) == _rows(feeds.decode_rejects(spark, base), rej)


def test_window_counts_match_batch(spark, scratch):
    base = data_dir("sf0.001")
    loc = matching.run_stream_window_counts(spark, f"{base}/affected_feed.parquet", f"{base}/volunteer_feed.parquet",
                                            f"{scratch}/out", f"{scratch}/ck")
    got = spark.read.parquet(loc["counts"])
    recs = feeds.records(spark, base)
    final_wm_us = _final_watermark(spark, base)
    w = window_index(F.col("arrival_ts"))
    want = (recs.groupBy(F.timestamp_seconds(w * 60).alias("window_start"), *S.MATCH_KEY, "side")
            .agg(F.count(F.lit(1)).alias("records"))
            .where((F.col("window_start").cast("long") + 60) * 1_000_000 <= final_wm_us))
    cols = ["window_start", *S.MATCH_KEY, "side", "records"]
    assert _rows(got, cols) == _rows(want, cols)


def test_registration_intake_stream_equals_batch(spark, scratch):
    base = data_dir("odd")
    loc = ingest.run_stream_registration_intake(spark, f"{base}/registrations.parquet", f"{scratch}/out",
                                                f"{scratch}/ck")
    cols = ["reg_id", "topic", "name", "phone", "category", "necessity", "city", "disponibility", "message"]
    assert _rows(spark.read.parquet(loc["messages"]), cols) == _rows(
        registration.registration_intake(spark, base), cols)
    # the published folders read back as feeds
    fed = spark.read.schema(S.FEED).parquet(f"{loc['messages']}/topic=affected")
    assert fed.where(F.col("value").isNull()).count() == 0


def test_phone_search_and_alert_centre_streams(spark, scratch):
    base = data_dir("sf0.001")
    file_by_phone(spark, f"{scratch}/filed", "logs", read_table(spark, base, "match_log"), read_table(spark, base, "expired_log"))
    out = ingest.run_stream_phone_search(spark, f"{base}/phone_lookups.parquet", f"{scratch}/filed", f"{scratch}/search",
                                         f"{scratch}/ck1")
    cols = ["lookup_id", "phone_input", "status", "n_matched", "n_unmatched"]
    assert _rows(spark.read.parquet(out), cols) == _rows(serving.phone_search(spark, base), cols)
    centre = ingest.run_stream_alert_center(spark, f"{base}/expired_log.parquet", f"{scratch}/centre",
                                            f"{scratch}/ck2")
    got = spark.read.parquet(centre).first()
    want = serving.alert_map(spark, base).first()
    assert got.n_alerts == want.n_alerts
    assert abs(got.center_latitude - want.center_latitude) < 1e-9


def test_streams_refuse_missing_locations(spark):
    import pytest
    with pytest.raises(ValueError):
        matching.run_stream_match(spark, "", "x", "y", "z")
    with pytest.raises(ValueError):
        ingest.run_stream_decode(spark, "a", "b", "out", "")


def test_feeds_spread_keeps_rows(spark):
    base = data_dir("sf0.001")
    assert read_feeds(spark, base).count() == 940


def _write_feed(spark, path, rows):
    """Rows ``(msg_id, 'HH:MM', payload dict)`` made up for the test, written as one feed file."""
    import json
    data = [(m, dt.datetime(2026, 10, 28, int(t[:2]), int(t[3:])), json.dumps(p).encode()) for m, t, p in rows]
    spark.createDataFrame(data, "msg_id bigint, arrival_ts timestamp, value binary").coalesce(1) \
        .write.mode("append").parquet(path)


KEY = {"city": "albal", "necessity": "palas", "disponibility": "morning", "name": "x", "phone": "1"}


def test_every_row_lands_in_one_place(spark, scratch):
    """Made-up messages, one file per batch, with a restart between any two of them."""
    a_in, v_in = f"{scratch}/a", f"{scratch}/v"
    batches = [
        ([(1, "10:00", KEY)], [(2, "10:00", KEY)]),
        ([(3, "12:00", KEY)], []),              # moves the watermark to 11:00 and closes the first window
        ([(4, "11:00", KEY)], [(5, "10:59", KEY), (6, "11:00", KEY)]),  # exactly at the watermark: on time; behind it: late
        ([], [(7, "14:00", "no payload")]),     # cannot be decoded, but moves the watermark all the same
        ([(8, "12:59", KEY)], []),              # late right after the batch that moved the watermark
    ]
    for affected, volunteers in batches:
        for path, rows in ((a_in, affected), (v_in, volunteers)):
            _write_feed(spark, path, rows)
        loc = matching.run_stream_match(spark, a_in, v_in, f"{scratch}/out", f"{scratch}/ck")
    decided = spark.read.schema(matching.DECIDED).parquet(loc["decided"])
    assert sorted((p.affected_msg_id, p.volunteer_msg_id) for p in retry.replay_pairs(decided).collect()) == [(1, 2), (4, 6)]
    assert [r.msg_id for r in retry.replay_expired(decided).collect()] == [3]
    late = spark.read.parquet(loc["late"]).collect()
    assert sorted((r.side, r.msg_id) for r in late) == [("affected", 8), ("volunteer", 5)]
    assert [(r.msg_id, r.reason) for r in spark.read.parquet(loc["quarantine"]).collect()] == [(7, "bad_json")]


def test_counts_leave_late_rows_out(spark, scratch):
    a_in, v_in = f"{scratch}/a", f"{scratch}/v"
    for rows in ([(1, "10:00", KEY), (2, "10:00", KEY)], [(3, "12:00", KEY)], [(4, "10:00", KEY), (5, "11:00", KEY)],
                 [(6, "13:00", KEY)]):
        _write_feed(spark, a_in, rows)
        _write_feed(spark, v_in, [])
        loc = matching.run_stream_window_counts(spark, a_in, v_in, f"{scratch}/out", f"{scratch}/ck")
    counts = spark.read.parquet(loc["counts"]).orderBy("window_start").collect()
    assert [(r.window_start.hour, r.records) for r in counts] == [(10, 2), (11, 1)]
    assert [r.msg_id for r in spark.read.parquet(loc["late"]).collect()] == [4]


def test_delivery_log_accounts_for_every_delivery(spark):
    base = data_dir("odd")
    log = sorted(map(tuple, spark.read.schema(S.LIVE_DELIVERIES).parquet(f"{base}/live_deliveries.parquet")
                     .select("received_ts", "delivery_id", "side", "msg_id", "arrival_ts", "value").collect()), key=repr)
    # plain Python: readings in order, each judged by what was received before it
    seen, late, on_time = None, set(), []
    for received in sorted({r[0] for r in log}):
        reading = [r for r in log if r[0] == received]
        for r in reading:
            behind = seen is not None and r[4] < seen - dt.timedelta(hours=1)
            late.add(r[1]) if behind else on_time.append(r)
        seen = max([r[4] for r in reading] + ([seen] if seen else []))
    want, records = {i: ("late", None) for i in late}, []
    epoch = dt.datetime(1970, 1, 1)
    for _, i, side, _, arrival, value in on_time:
        reason, rec = model.decode(side, bytes(value)) if side in S.SIDES else ("bad_side", None)
        if reason:
            want[i] = ("rejected", None)
        else:
            records.append({"i": i, "side": side, "w": int((arrival - epoch).total_seconds() // 60),
                            "key": tuple(rec[k] for k in model.KEYS), "processed": rec["processed"]})
    pairs, fates = model.replay(records)
    last = (seen - epoch - dt.timedelta(hours=1)).total_seconds() // 60
    for r in records:
        fate = fates[r["i"]]
        want[r["i"]] = (fate[0], fate[1]) if fate[1] + 1 <= last else ("waiting", None)
    n_pairs = Counter(x for w, a, v in pairs for x in (a, v))
    got = live.live_matching(spark, base).collect()
    assert len(got) == len(log)
    for r in got:
        w = None if r.outcome_window is None else int((r.outcome_window - epoch).total_seconds() // 60)
        assert (r.outcome, w) == want[r.delivery_id]
        assert r.pairs == (n_pairs[r.delivery_id] if r.outcome == "matched" else 0)
    assert {r.delivery_id for r in vocabulary.late_arrivals(spark, base).collect()} == late
    assert {r.delivery_id for r in live.stream_late_rows(spark, base).collect()} == late


def test_log_split_into_files_out_of_order(spark, scratch):
    """The delivery log in one file, and in many whose order is not that of reception, give the same outcomes."""
    base = data_dir("odd")
    log = spark.read.schema(S.LIVE_DELIVERIES).parquet(f"{base}/live_deliveries.parquet")
    log.orderBy(F.xxhash64("delivery_id")).repartition(7).write.parquet(f"{scratch}/live_deliveries.parquet")
    assert sorted(map(tuple, live.live_matching(spark, scratch).collect()), key=repr) == sorted(
        map(tuple, live.live_matching(spark, base).collect()), key=repr)


def test_live_and_batch_jobs_share_tables_and_a_repeated_batch_adds_nothing(spark, scratch):
    base = data_dir("sf0.01")
    args = (spark, f"{base}/affected_feed.parquet", f"{base}/volunteer_feed.parquet", f"{scratch}/out", f"{scratch}/ck")
    matching.run_stream_match(*args)
    live_rows = read_results(spark, f"{scratch}/out", "matched").count()
    assert live_rows > 0
    # the job stops after it has stored a batch, but before Spark has noted that: the batch is run again
    commits = f"{scratch}/ck/matching/commits"
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    os.remove(f"{commits}/{last}"), os.remove(f"{commits}/.{last}.crc")
    matching.run_stream_match(*args)
    assert read_results(spark, f"{scratch}/out", "matched").count() == live_rows
    pipeline.run_replay(spark, base, f"{scratch}/out", "night")
    together = spark.read.parquet(table_of(f"{scratch}/out", "matched"))
    assert together.columns == S.MATCHED.names
    assert together.count() == live_rows + batch.replay_match(spark, base).count()
