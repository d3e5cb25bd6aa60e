"""Jobs that write: result-table sinks, republished retries and registration intake, read back."""

from __future__ import annotations

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reliefmatch import schemas as S
from reliefmatch.operators import retry, rounds
from reliefmatch.operators.decode import decode_feeds, records_of
from reliefmatch.plans import feeds, matching, pipeline, registration
from reliefmatch.sources.results import Run, read_results, table_of
from reliefmatch.sources.tables import read_feed_paths, read_feeds

from conftest import data_dir

SCALE = "odd"


def _rows(df, cols=None):
    return sorted(map(tuple, (df.select(*cols) if cols else df).collect()), key=repr)


def test_replay_job_appends_and_accounts(spark, scratch):
    base = data_dir(SCALE)
    run = pipeline.run_replay(spark, base, scratch, "first")
    # any reader gets exactly the declared columns
    matched = spark.read.parquet(table_of(scratch, "matched"))
    pairs = matching.replay_match(spark, base)
    assert matched.columns == S.MATCHED.names and _rows(matched) == _rows(pairs, S.MATCHED.names)
    unmatched = spark.read.parquet(table_of(scratch, "unmatched"))
    assert unmatched.columns == S.UNMATCHED.names
    assert _rows(unmatched) == _rows(matching.replay_unmatched(spark, base), S.UNMATCHED.names)
    assert spark.read.parquet(f"{run.location}/quarantine").count() == feeds.decode_rejects(spark, base).count()
    # the same run again adds nothing; another run appends its rows
    pipeline.run_replay(spark, base, scratch, "first")
    assert read_results(spark, scratch, "matched").count() == pairs.count()
    pipeline.run_replay(spark, base, scratch, "second")
    assert read_results(spark, scratch, "matched").count() == 2 * pairs.count()
    with pytest.raises(ValueError):
        pipeline.run_replay(spark, base, "", "first")


# Pairs made up for the tests, one of them without a town.
PAIRS = [("albal", "palas", "morning", "a", "1", "b", "2", 1.0, 2.0), (None, "palas", "morning", "a", "1", "b", "2", None, None)]


def test_rows_without_required_columns_are_refused(spark, scratch):
    run = Run(spark, scratch, "r")
    run.write_result("matched", spark.createDataFrame(PAIRS, S.MATCHED))
    run.publish()
    assert _rows(read_results(spark, scratch, "matched")) == PAIRS[:1]
    assert _rows(spark.read.parquet(f"{run.location}/refused_matched")) == PAIRS[1:]
    for out_dir, name in (("", "r"), (scratch, ""), (scratch, "a/b"), (scratch, "_r")):
        with pytest.raises(ValueError):
            Run(spark, out_dir, name)


def test_a_run_shows_all_its_tables_or_none(spark, scratch, monkeypatch):
    """The job is stopped after each of its writes in turn, then repeated."""
    base = data_dir("sf0.001")
    write = Run.write

    def tables():
        return [read_results(spark, scratch, name).count() for name in ("matched", "unmatched")]

    for stop_after in (1, 2, 3):
        writes = []

        def stopping(self, name, *args, **kwargs):
            write(self, name, *args, **kwargs)
            writes.append(name)
            if len(writes) == stop_after:
                raise KeyboardInterrupt

        monkeypatch.setattr(Run, "write", stopping)
        with pytest.raises(KeyboardInterrupt):
            pipeline.run_replay(spark, base, scratch, "night")
        assert len(writes) == stop_after and tables() == [0, 0]
    monkeypatch.setattr(Run, "write", write)
    for _ in range(2):
        pipeline.run_replay(spark, base, scratch, "night")
        assert tables() == [matching.replay_match(spark, base).count(), matching.replay_unmatched(spark, base).count()]


def test_one_round_stores_all_it_yields(spark, scratch):
    base = data_dir(SCALE)
    run = pipeline.run_round(spark, base, scratch, "round")
    flagged = rounds.with_partners(feeds.records(spark, base))
    unpaired = rounds.unpaired_records(flagged)
    expired, retries = unpaired.where("outcome = 'expired'"), unpaired.where("outcome = 'retry'")

    # every record is in a pair, among the expired or among the retries
    assert _rows(read_results(spark, scratch, "matched")) == _rows(matching.window_match(spark, base), S.MATCHED.names)
    assert read_results(spark, scratch, "unmatched").count() == expired.count()
    assert spark.read.parquet(f"{run.location}/quarantine").count() == feeds.decode_rejects(spark, base).count()
    assert flagged.where("paired").count() + unpaired.count() == feeds.records(spark, base).count()

    # retries read back as feeds, with the same fields, one more attempt and ids that no delivery has
    folders = [f"{run.location}/feeds/side={side}" for side in S.SIDES]
    assert spark.read.parquet(folders[0]).columns == S.FEED.names
    published = spark.read.parquet(f"{run.location}/published")
    again = records_of(decode_feeds(read_feed_paths(spark, *folders)))
    got = again.join(published.select("msg_id", "source_msg_id"), "msg_id")
    cols = [c for c in S.RECORD_COLUMNS if c not in ("msg_id", "arrival_ts")]
    assert _rows(got.select("source_msg_id", *cols)) == _rows(retries.select("msg_id", *cols))
    assert published.select("msg_id").distinct().count() == published.count()
    assert published.join(read_feeds(spark, base), "msg_id").count() == 0
    early = got.join(retries.select(F.col("msg_id").alias("source_msg_id"), "w"), "source_msg_id").where(
        F.unix_micros("arrival_ts") < (F.col("w") + 1) * 60_000_000)
    assert early.count() == 0
    payload = json.loads(published.first().payload)
    assert payload["type"] in S.SIDES and payload["processed"] >= 1


def test_stored_round_equals_tagged_outcomes(spark):
    base = data_dir("sf0.001")
    stored = Counter(r.destination.replace("affected_feed", "retry").replace("volunteer_feed", "retry")
                     .replace("unmatched", "expired") for r in pipeline.store_round(spark, base).collect())
    assert stored == Counter(r.outcome for r in matching.single_round(spark, base).collect())


def test_whole_job_reports_its_tables(spark):
    base = data_dir("sf0.001")
    assert {r.table_name: r.rows for r in pipeline.matching_pipeline(spark, base).collect()} == {
        "quarantine": feeds.decode_rejects(spark, base).count(), "matched": matching.replay_match(spark, base).count(),
        "unmatched": matching.replay_unmatched(spark, base).count()}


def test_registration_intake_publishes_readable_feeds(spark, scratch):
    base = data_dir(SCALE)
    pipeline.run_registration_intake(spark, f"{base}/registrations.parquet", f"{scratch}/feeds",
                                     f"{scratch}/rejects")
    intake = registration.registration_intake(spark, base)
    decoded = records_of(decode_feeds(read_feed_paths(spark, f"{scratch}/feeds/topic=affected",
                                                      f"{scratch}/feeds/topic=volunteer")))
    cols = ["name", "phone", "category", "necessity", "city", "disponibility", "message"]
    got = decoded.select(F.col("msg_id").alias("reg_id"), F.col("side").alias("topic"), *cols)
    # the form does not check the town, so an entry without one is published and then quarantined
    keyed = intake.where(F.col("city").isNotNull())
    assert _rows(got) == _rows(keyed, ["reg_id", "topic", *cols])
    quarantined = decode_feeds(read_feed_paths(spark, f"{scratch}/feeds/topic=affected",
                                               f"{scratch}/feeds/topic=volunteer")).where(F.col("reason").isNotNull())
    assert {r.reason for r in quarantined.select("reason").distinct().collect()} <= {"bad_key"}
    assert quarantined.count() == intake.where(F.col("city").isNull()).count()
    rejected = spark.read.parquet(f"{scratch}/rejects")
    total = spark.read.parquet(f"{base}/registrations.parquet").count()
    assert rejected.count() + intake.count() == total
    assert rejected.where(F.col("reason").isNull()).count() == 0


def test_cohort_replay_equals_record_replay(spark):
    recs = feeds.records(spark, data_dir(SCALE))
    per_record = retry.side_totals(retry.replay_outcomes(recs), []).first()
    from reliefmatch.operators.windows import window_index
    per_cohort = retry.side_totals(retry.replay_outcomes(retry.cohorts(recs, window_index(F.col("arrival_ts")))),
                                   []).first()
    assert tuple(per_record) == tuple(per_cohort)
    assert per_record.pairs == matching.replay_match(spark, data_dir(SCALE)).count()
