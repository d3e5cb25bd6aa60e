"""Tuning and load-profile jobs built on replay matching: sweeps, pools, quantiles, sketches."""

from __future__ import annotations

from functools import reduce
from math import gcd

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas as S
from ..operators import retry
from ..operators.common import materialize, with_scalars
from ..operators.windows import DEFAULT_WINDOW_SECONDS, window_index, window_start
from .feeds import records
from .matching import FATE, outcomes

K = S.MATCH_KEY

ATTEMPT_LIMITS = list(range(1, 11))
WINDOW_LENGTHS = [30, 60, 120, 300]


def attempt_limit_sweep(spark: SparkSession, base_dir: str, limits: list[int] = ATTEMPT_LIMITS) -> DataFrame:
    """Replay under each attempt limit in one job; what is shuffled for the replay does not grow with the limits."""
    c = materialize(retry.cohorts(records(spark, base_dir, FATE), window_index(F.col("arrival_ts"))))
    return retry.side_totals(retry.replay_outcomes(c, max_attempts=limits), ["max_attempts"])


def window_length_sweep(spark: SparkSession, base_dir: str, lengths: list[int] = WINDOW_LENGTHS) -> DataFrame:
    """Replay under each window length in one job.

    Cohorts are built on the finest common grid (the greatest common divisor
    of the lengths); each length's window number is derived from it.
    """
    grid = reduce(gcd, lengths)
    c = retry.cohorts(records(spark, base_dir, FATE), window_index(F.col("arrival_ts"), grid))
    c = c.withColumn("window_seconds", F.explode(F.array(*[F.lit(x).cast("bigint") for x in lengths])))
    c = materialize(c.withColumn("w", F.floor(F.col("w") * grid / F.col("window_seconds")).cast("bigint"))
                    .groupBy("window_seconds", *K, "w", "side", "processed").agg(F.sum("n").alias("n")))
    o = retry.replay_outcomes(c, window_seconds="window_seconds", scenario=["window_seconds"])
    return retry.side_totals(o, ["window_seconds"])


def pool_size_by_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pool sizes per key and window: each cohort sits in the pool from arrival to its outcome window."""
    c = materialize(retry.cohorts(records(spark, base_dir, FATE), window_index(F.col("arrival_ts"))))
    o = retry.replay_outcomes(c)
    spans = o.withColumn("pw", F.explode(F.sequence(F.col("w"), F.col("outcome_w"))))
    pools = spans.groupBy(*K, "pw").agg(
        F.sum(F.when(F.col("side") == S.AFFECTED, F.col("n")).otherwise(0)).cast("bigint").alias("pool_affected"),
        F.sum(F.when(F.col("side") == S.VOLUNTEER, F.col("n")).otherwise(0)).cast("bigint").alias("pool_volunteers"))
    both = (F.col("pool_affected") > 0) & (F.col("pool_volunteers") > 0)
    return pools.select(window_start(F.col("pw")).alias("window_start"), *K, "pool_affected", "pool_volunteers",
                        F.when(both, F.lit("matched")).otherwise(F.lit("wait")).alias("outcome"))


def approx_match_delay_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10_000) -> DataFrame:
    """p50 / p90 / p99 of waiting time per side, from Spark's mergeable quantile summaries.

    ``percentile_approx`` returns observed values with rank error at most
    ``1 / accuracy``, and merges per-partition summaries instead of sorting.
    """
    m = outcomes(spark, base_dir, FATE).where(F.col("outcome") == "matched")
    end_us = (F.col("outcome_w") + 1) * DEFAULT_WINDOW_SECONDS * 1_000_000
    delay = (end_us - F.unix_micros("arrival_ts")) / 1_000_000
    q = F.percentile_approx(delay, [0.5, 0.9, 0.99], accuracy)
    return (m.groupBy("side").agg(F.count(F.lit(1)).alias("matched_records"), q.alias("q"))
            .select("side", "matched_records", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def approx_distinct_phones_by_city(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Distinct phones per city and side with HyperLogLog++ (mergeable, fixed memory per group)."""
    r = records(spark, base_dir)
    phone = F.when(F.col("phone").isNotNull() & (F.col("phone") != ""), F.col("phone"))
    return r.groupBy("city", "side").agg(F.count(F.lit(1)).alias("records"),
                                         F.approx_count_distinct(phone, rsd).alias("est_phones"))


def approx_hot_keys(spark: SparkSession, base_dir: str, min_share: float = 0.01) -> DataFrame:
    """Match keys holding at least ``min_share`` of all records.

    The key space is small and counts combine map-side, so counting every
    key exactly (a partial aggregate) is cheaper than a sketch and its
    estimates carry no error.
    """
    counts = materialize(records(spark, base_dir).groupBy(*K).agg(F.count(F.lit(1)).alias("est_records")))
    total = counts.agg(F.sum("est_records").alias("__total"))
    j = with_scalars(counts, total).withColumn("share", F.col("est_records") / F.col("__total"))
    return j.where(F.col("share") >= min_share).select(*K, "est_records", "share")
