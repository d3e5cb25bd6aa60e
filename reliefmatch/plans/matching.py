"""Matching jobs over the stored feeds: one round per window, and replay with retries.

Each function takes ``(spark, base_dir)`` and returns a DataFrame. Functions
whose plan would read decoded records or their outcomes more than once store
them when called (``operators.common.materialize``); the rest is lazy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas as S
from ..operators import retry, rounds
from ..operators.common import materialize, with_scalars
from ..operators.outreach import dispatch, help_from_neighbours
from ..operators.windows import DEFAULT_MAX_ATTEMPTS, DEFAULT_WINDOW_SECONDS, window_index, window_start
from ..functions.text import utc_day
from ..sources.tables import read_feeds, read_table
from .feeds import decoded_feeds, records, records_once

K = S.MATCH_KEY


# What each kind of job needs of a record.
MEETING = ("side", "arrival_ts", *K)
PAIRING = ("msg_id", *MEETING, "name", "phone", "latitude", "longitude")
FATE = (*MEETING, "processed")


# One round per window (no carry-over) ---------------------------------------

def window_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    return rounds.window_groups(records(spark, base_dir, ("msg_id", *MEETING)))


def window_match(spark: SparkSession, base_dir: str) -> DataFrame:
    return rounds.window_match(records_once(spark, base_dir, PAIRING))


def unmatched_affected(spark: SparkSession, base_dir: str) -> DataFrame:
    return rounds.unmatched_side(records_once(spark, base_dir, ("msg_id", *MEETING)), S.AFFECTED)


def unmatched_volunteers(spark: SparkSession, base_dir: str) -> DataFrame:
    return rounds.unmatched_side(records_once(spark, base_dir, ("msg_id", *MEETING)), S.VOLUNTEER)


def single_round(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs, retries and expiries of one round; the records are marked once and read by both branches."""
    flagged = rounds.with_partners(records_once(spark, base_dir, ("msg_id", *FATE)))
    return rounds.single_round(materialize(flagged))


# Replay with retries --------------------------------------------------------

def outcomes(spark: SparkSession, base_dir: str, columns: tuple[str, ...],
             window_seconds: int = DEFAULT_WINDOW_SECONDS, max_attempts: int = DEFAULT_MAX_ATTEMPTS) -> DataFrame:
    """The named columns of every decoded record with its replayed fate (see ``operators.retry``).

    The replay reads the records twice: to find the firing windows, and to
    join them back.
    """
    return retry.replay_outcomes(records_once(spark, base_dir, columns), window_seconds, max_attempts)


def cohort_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fates of cohorts: records alike in key, window, side and attempts, with their number ``n``."""
    arrival = window_index(F.col("arrival_ts"))
    return retry.replay_outcomes(materialize(retry.cohorts(records(spark, base_dir, FATE), arrival)))


def replay_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every pair of the replay; the outcomes are stored because both sides of the pairing read them."""
    return retry.replay_pairs(materialize(outcomes(spark, base_dir, (*PAIRING, "processed"))))


def replay_unmatched(spark: SparkSession, base_dir: str) -> DataFrame:
    return retry.replay_expired(outcomes(spark, base_dir, S.RECORD_COLUMNS))


def match_rate_by_key(spark: SparkSession, base_dir: str) -> DataFrame:
    totals = retry.side_totals(cohort_outcomes(spark, base_dir), K)
    affected = F.col("affected_matched") + F.col("affected_expired")
    volunteers = F.col("volunteer_matched") + F.col("volunteer_expired")
    rate = (F.col("affected_matched") + F.col("volunteer_matched")) / (affected + volunteers)
    return totals.select(*K, affected.alias("affected_records"), volunteers.alias("volunteer_records"),
                         "affected_matched", "volunteer_matched", "affected_expired", "volunteer_expired", "pairs",
                         rate.alias("match_rate"))


def _matched_with_wait(o: DataFrame, window_seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    m = o.where(F.col("outcome") == "matched")
    end_us = (F.col("outcome_w") + 1) * window_seconds * 1_000_000
    return m.withColumn("wait_seconds", (end_us - F.unix_micros("arrival_ts")) / 1_000_000)


def wait_time_by_key(spark: SparkSession, base_dir: str) -> DataFrame:
    m = _matched_with_wait(outcomes(spark, base_dir, FATE))
    return m.groupBy(*K, "side").agg(
        F.count(F.lit(1)).alias("matched_records"),
        F.avg("attempts").alias("mean_attempts"),
        F.max("attempts").alias("max_attempts_used"),
        F.avg("wait_seconds").alias("mean_wait_seconds"))


def attempt_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    attempts = F.when(F.col("outcome") == "matched", F.col("attempts"))
    return cohort_outcomes(spark, base_dir).groupBy("side", attempts.alias("attempts")).agg(F.sum("n").alias("records"))


def daily_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    o = cohort_outcomes(spark, base_dir).withColumn("day", utc_day(spark, window_start(F.col("outcome_w"))))
    totals = retry.side_totals(o, ["day"])
    return totals.select("day", "pairs", "affected_matched", "volunteer_matched",
                         "affected_expired", "volunteer_expired")


def pending_at_end(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records whose outcome falls after the window of the last feed row.

    Outcomes up to that window depend only on arrivals up to it, so the
    records still pooled there are exactly those decided later. The last
    window is that of the latest row of either feed, rejected rows included.
    """
    o = outcomes(spark, base_dir, ("msg_id", *FATE))
    last = read_feeds(spark, base_dir).agg(window_index(F.max("arrival_ts")).alias("t"))
    p = with_scalars(o, last).where(F.col("outcome_w") > F.col("t"))
    return p.select("msg_id", "side", window_start(F.col("w")).alias("window_start"), *K,
                    (F.col("processed") + F.col("t") - F.col("w") + 1).alias("attempts"))


def outcome_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per side: feed rows, rejects, records, and how the records were decided.

    A record counts as matched when its match window holds a matched record of
    the other side, that is when some pair names it, and as expired when the
    replay expires it. Correct matching leaves nothing unaccounted and nothing
    decided twice.
    """
    decoded = materialize(decoded_feeds(spark, base_dir).select(*FATE, "reason"))
    feed = decoded.groupBy("side").agg(F.count(F.lit(1)).alias("feed_rows"),
                                       F.count_if(F.col("reason").isNotNull()).alias("rejected"))
    cohorts = materialize(retry.cohorts(decoded.where("reason is null"), window_index(F.col("arrival_ts"))))
    matched = F.col("outcome") == "matched"
    per_window = retry.replay_outcomes(cohorts).groupBy(*K, "outcome_w").agg(*[
        F.coalesce(F.sum(F.when((F.col("side") == side) & is_outcome, F.col("n"))), F.lit(0)).alias(f"{side}_{name}")
        for side in S.SIDES for name, is_outcome in (("matched", matched), ("expired", ~matched))])
    other = dict(zip(S.SIDES, reversed(S.SIDES)))
    decided = per_window.select(F.inline(F.array(*[
        F.struct(F.lit(side).alias("side"), F.col(f"{side}_expired").alias("expired"),
                 F.when(F.col(f"{other[side]}_matched") > 0, F.col(f"{side}_matched")).otherwise(0).alias("matched"))
        for side in S.SIDES]))).groupBy("side").agg(F.sum("matched").alias("matched"), F.sum("expired").alias("expired"))
    records_n = F.col("feed_rows") - F.col("rejected")
    matched_n, expired_n = (F.coalesce(c, F.lit(0)) for c in ("matched", "expired"))
    return feed.join(decided, "side", "left").select(
        "side", "feed_rows", "rejected", records_n.alias("records"), matched_n.alias("matched"),
        expired_n.alias("expired"), (records_n - matched_n - expired_n).alias("unaccounted"),
        F.greatest(matched_n + expired_n - records_n, F.lit(0)).alias("both"))


# What volunteers can do next --------------------------------------------------

def dispatch_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """A visiting list: one volunteer for every affected message that the replay matches, evenly spread."""
    return dispatch(outcomes(spark, base_dir, ("msg_id", *FATE, "phone")))


def neighbour_help(spark: SparkSession, base_dir: str) -> DataFrame:
    """The nearest town whose unused offers could have met each expired request."""
    return help_from_neighbours(outcomes(spark, base_dir, ("msg_id", *FATE)), read_table(spark, base_dir, "places"))
