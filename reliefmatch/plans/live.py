"""Streaming jobs run over the stored tables read as streams.

Each function replays stored tables through a streaming job into a fresh
folder below the session's checkpoint root (output and checkpoint alike),
waits until the input is drained, and returns what the job stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas as S
from ..operators import retry
from ..operators.registration import INTAKE_COLUMNS
from ..operators.windows import window_start
from ..session import fresh_location
from ..sources.phone_files import file_by_phone
from ..sources.tables import read_if_stored, read_table, table_path
from ..streaming import ingest, matching

K = S.MATCH_KEY
COUNTS = T.StructType([T.StructField("window_start", T.TimestampType()), *[T.StructField(c, T.StringType()) for c in K],
                       T.StructField("side", T.StringType()), T.StructField("records", T.LongType())])


def _feeds(base_dir: str) -> tuple[str, str]:
    return table_path(base_dir, "affected_feed"), table_path(base_dir, "volunteer_feed")


def _run_match(spark: SparkSession, base_dir: str, purpose: str, max_attempts: int) -> dict[str, str]:
    root = fresh_location(spark, purpose)
    a, v = _feeds(base_dir)
    return matching.run_stream_match(spark, a, v, f"{root}/out", f"{root}/checkpoint", max_attempts=max_attempts)


def stream_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    root = fresh_location(spark, "stream_decode")
    a, v = _feeds(base_dir)
    loc = ingest.run_stream_decode(spark, a, v, f"{root}/out", f"{root}/checkpoint")
    return spark.read.schema(S.RECORD).parquet(loc["records"]).select(*S.RECORD_COLUMNS)


def _read_outputs(spark: SparkSession, path: str, columns) -> DataFrame:
    return spark.read.parquet(path).select(*columns)


def _decided(spark: SparkSession, location: str) -> DataFrame:
    return read_if_stored(spark, location, matching.DECIDED)


def stream_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of the live matching job, with the ids and windows of its decided records."""
    return retry.replay_pairs(_decided(spark, _run_match(spark, base_dir, "stream_match", 7)["decided"]))


def stream_unmatched(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expiries of the live matching job."""
    return retry.replay_expired(_decided(spark, _run_match(spark, base_dir, "stream_unmatched", 7)["decided"]))


def window_match_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """One round per window on live feeds: matching with a single attempt, pairs only."""
    return retry.replay_pairs(_decided(spark, _run_match(spark, base_dir, "window_match_stream", 1)["decided"]))


def _match_log(spark: SparkSession, base_dir: str, purpose: str) -> dict[str, str]:
    root = fresh_location(spark, purpose)
    return matching.run_log_match(spark, table_path(base_dir, "live_deliveries"), f"{root}/out", f"{root}/checkpoint")


def stream_late_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deliveries that the live matching job set aside because they came behind its watermark."""
    late = _match_log(spark, base_dir, "stream_late_rows")["late"]
    return read_if_stored(spark, late, matching.LATE)


def live_matching(spark: SparkSession, base_dir: str) -> DataFrame:
    """What live matching did with every delivery of the log: each has exactly one outcome.

    A delivery that is in none of the job's tables still waits for a partner.
    """
    loc = _match_log(spark, base_dir, "live_matching")
    decided = _decided(spark, loc["decided"])
    meeting = [*K, "outcome_w"]
    sides = decided.where("outcome = 'matched'").groupBy(*meeting).agg(
        F.count_if(F.col("side") == S.AFFECTED).alias("affected"), F.count_if(F.col("side") == S.VOLUNTEER).alias("volunteers"))
    partners = F.when(F.col("side") == S.AFFECTED, F.col("volunteers")).otherwise(F.col("affected"))
    settled = decided.join(sides, meeting, "left").select(
        "delivery_id", "outcome", window_start(F.col("outcome_w")).alias("outcome_window"),
        F.when(F.col("outcome") == "matched", partners).otherwise(0).cast("long").alias("pairs"))
    for name, schema, outcome in (("late", matching.LATE, "late"), ("quarantine", matching.REFUSED, "rejected")):
        settled = settled.unionByName(read_if_stored(spark, loc[name], schema).select(
            "delivery_id", F.lit(outcome).alias("outcome")), allowMissingColumns=True)
    return (read_table(spark, base_dir, "live_deliveries").select("delivery_id").join(settled, "delivery_id", "left")
            .select("delivery_id", F.coalesce("outcome", F.lit("waiting")).alias("outcome"), "outcome_window",
                    F.coalesce("pairs", F.lit(0)).cast("long").alias("pairs")))


def stream_window_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    root = fresh_location(spark, "stream_window_counts")
    a, v = _feeds(base_dir)
    loc = matching.run_stream_window_counts(spark, a, v, f"{root}/out", f"{root}/checkpoint")
    return read_if_stored(spark, loc["counts"], COUNTS)


def stream_registration_intake(spark: SparkSession, base_dir: str) -> DataFrame:
    root = fresh_location(spark, "stream_registration_intake")
    loc = ingest.run_stream_registration_intake(spark, table_path(base_dir, "registrations"),
                                                f"{root}/out", f"{root}/checkpoint")
    return _read_outputs(spark, loc["messages"], INTAKE_COLUMNS)


def stream_phone_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Answers to the stored searches, read as a stream, from the result tables filed by phone."""
    root = fresh_location(spark, "stream_phone_search")
    file_by_phone(spark, f"{root}/filed", "logs", read_table(spark, base_dir, "match_log"),
                  read_table(spark, base_dir, "expired_log"))
    out = ingest.run_stream_phone_search(spark, table_path(base_dir, "phone_lookups"), f"{root}/filed", f"{root}/out",
                                         f"{root}/checkpoint")
    return _read_outputs(spark, out, ["lookup_id", "phone_input", "status", "n_matched", "n_unmatched"])


def stream_alert_center(spark: SparkSession, base_dir: str) -> DataFrame:
    root = fresh_location(spark, "stream_alert_center")
    out = ingest.run_stream_alert_center(spark, table_path(base_dir, "expired_log"), f"{root}/out",
                                         f"{root}/checkpoint")
    schema = T.StructType([T.StructField("n_alerts", T.LongType()),
                           T.StructField("center_latitude", T.DoubleType()),
                           T.StructField("center_longitude", T.DoubleType())])
    return spark.read.schema(schema).parquet(out).select(
        F.col("n_alerts"), "center_latitude", "center_longitude")
