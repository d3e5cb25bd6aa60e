"""End-to-end batch jobs that write: result tables, quarantine, republished retries, intake.

Each job takes explicit input and output locations and refuses to start
without them. The query functions at the bottom run a job into a fresh folder
below the session's checkpoint root and read back what it stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas as S
from ..operators import registration as R
from ..operators import retry, rounds
from ..operators.common import materialize, with_scalars
from ..operators.decode import decode_feeds, payload_column, records_of, rejects_of
from ..operators.windows import window_end
from ..session import fresh_location
from ..sources.archive import merge_into_archive, read_archive
from ..sources.results import Run, read_results
from ..sources.tables import read_feeds, read_path
from .matching import replay_match, replay_unmatched


def _need(**locations: str) -> None:
    for what, loc in locations.items():
        if not loc:
            raise ValueError(f"no {what} location given")


def run_replay(spark: SparkSession, input_dir: str, out_dir: str, run_id: str) -> Run:
    """Replay the stored feeds and store all it yields as the run ``run_id`` of the results in ``out_dir``.

    The run holds the pairs (``matched``), the expiries (``unmatched``) and the
    rejected rows (``quarantine``). They become visible together once all are
    written. A run that is already stored adds nothing.
    """
    _need(input=input_dir, output=out_dir)
    run = Run(spark, out_dir, run_id)
    if run.stored:
        return run
    decoded = materialize(decode_feeds(read_feeds(spark, input_dir)))
    run.write("quarantine", rejects_of(decoded))
    outcomes = materialize(retry.replay_outcomes(records_of(decoded)))
    run.write_result("matched", retry.replay_pairs(outcomes))
    run.write_result("unmatched", retry.replay_expired(outcomes))
    run.publish()
    return run


def run_round(spark: SparkSession, input_dir: str, out_dir: str, run_id: str) -> Run:
    """One matching round over the stored feeds, stored as the run ``run_id`` of the results in ``out_dir``.

    The run holds pairs (``matched``), expired records (``unmatched``) and
    rejects (``quarantine``). The records with attempts left go to
    ``feeds/side=<side>`` in the feeds' own layout, where each reads back as a
    feed. New message ids continue after the largest id of the input, so they
    never collide with a delivered message. ``published`` keeps which message
    each of them came from. A run that is already stored adds nothing.
    """
    _need(input=input_dir, output=out_dir)
    run = Run(spark, out_dir, run_id)
    if run.stored:
        return run
    feeds = read_feeds(spark, input_dir)
    decoded = materialize(decode_feeds(feeds))
    run.write("quarantine", rejects_of(decoded))
    flagged = materialize(rounds.with_partners(records_of(decoded)))
    run.write_result("matched", rounds.paired_records(flagged))
    unpaired = rounds.unpaired_records(flagged)
    run.write_result("unmatched", unpaired.where("outcome = 'expired'").withColumnsRenamed(
        {"latitude": "affected_latitude", "longitude": "affected_longitude"}).withColumn("type", F.col("side")))

    # The earliest a republished message can arrive is the end of the round's window.
    retries = unpaired.where("outcome = 'retry'").select(
        "side", F.col("msg_id").alias("source_msg_id"), payload_column().alias("payload"),
        window_end(F.col("w")).alias("arrival_ts"))
    last = feeds.agg(F.coalesce(F.max("msg_id"), F.lit(0)).alias("last_id"))
    published = run.write("published", with_scalars(retries, last).withColumn(
        "msg_id", F.col("last_id") + 1 + F.monotonically_increasing_id()).drop("last_id"))
    run.write("feeds", published.select("side", "msg_id", "arrival_ts", F.col("payload").cast("binary").alias("value")),
              partition_by=("side",))
    run.publish()
    return run


def run_registration_intake(spark: SparkSession, registrations_path: str, out_dir: str,
                            rejects_path: str) -> None:
    """Validate and normalise form submissions; publish messages per topic and store rejects.

    Accepted messages go to ``<out_dir>/topic=<topic>`` in the feeds' layout
    (with the normalised fields alongside), rejects with their reason to
    ``rejects_path``.
    """
    _need(input=registrations_path, output=out_dir, rejects=rejects_path)
    regs = read_path(spark, registrations_path, S.REGISTRATIONS)
    accepted, rejected = R.intake(regs)
    published = accepted.select(*R.INTAKE_COLUMNS, F.col("reg_id").alias("msg_id"),
                                F.col("submitted_ts").alias("arrival_ts"),
                                F.col("payload").cast("binary").alias("value"))
    published.write.mode("append").partitionBy("topic").parquet(out_dir)
    rejected.write.mode("append").parquet(rejects_path)


# Query functions: run a job into a fresh folder and read back what it stored.

def _stored_once(spark: SparkSession, name: str, rows: DataFrame) -> DataFrame:
    """The result table ``name`` after one run into an empty location."""
    out = fresh_location(spark, f"{name}_sink")
    run = Run(spark, out, "replay")
    run.write_result(name, rows)
    run.publish()
    return read_results(spark, out, name)


def matched_sink(spark: SparkSession, base_dir: str) -> DataFrame:
    """The matched table after one replay into an empty location."""
    return _stored_once(spark, "matched", replay_match(spark, base_dir))


def unmatched_sink(spark: SparkSession, base_dir: str) -> DataFrame:
    """The unmatched table after one replay into an empty location."""
    return _stored_once(spark, "unmatched", replay_unmatched(spark, base_dir))


def republish_retries(spark: SparkSession, base_dir: str) -> DataFrame:
    """One round's retries as published, with the message each came from."""
    run = run_round(spark, base_dir, fresh_location(spark, "republish_retries"), "round")
    return spark.read.parquet(f"{run.location}/published").select("side", "source_msg_id", "payload")


def store_round(spark: SparkSession, base_dir: str) -> DataFrame:
    """All that one round stored in an empty location, read back: pairs, expiries and both feeds' retries."""
    out = fresh_location(spark, "store_round")
    run = run_round(spark, base_dir, out, "round")
    pairs = read_results(spark, out, "matched").withColumn("destination", F.lit("matched")).withColumn(
        "processed", F.lit(None).cast("long"))
    expired = read_results(spark, out, "unmatched").withColumn("destination", F.lit("unmatched"))
    retried = records_of(decode_feeds(spark.read.schema(
        T.StructType([*S.FEED.fields, T.StructField("side", T.StringType())])).parquet(f"{run.location}/feeds")))
    singles = expired.unionByName(retried.select(
        F.concat("side", F.lit("_feed")).alias("destination"), F.col("side").alias("type"),
        F.col("latitude").alias("affected_latitude"), F.col("longitude").alias("affected_longitude"),
        "processed", "name", "phone", *S.KEY_FIELDS), allowMissingColumns=True)
    for side in S.SIDES:
        for field in ("name", "phone"):
            singles = singles.withColumn(f"{side}_{field}", F.when(F.col("type") == side, F.col(field)))
    columns = ["destination", *S.KEY_FIELDS, "affected_name", "affected_phone", "volunteer_name", "volunteer_phone",
               "processed", "affected_latitude", "affected_longitude"]
    return pairs.select(columns).unionByName(singles.select(columns))


def matching_pipeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the whole batch job into an empty location; rows each table received.

    ``(table_name, rows)`` for the quarantine, the matched and the unmatched
    table, read back from what was written.
    """
    run = run_replay(spark, base_dir, fresh_location(spark, "matching_pipeline"), "replay")
    parts = [spark.read.parquet(f"{run.location}/{name}").agg(F.lit(name).alias("table_name"),
                                                              F.count(F.lit(1)).alias("rows"))
             for name in ("quarantine", "matched", "unmatched")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def archive_feeds(spark: SparkSession, base_dir: str) -> DataFrame:
    """The archive of both raw feeds after one load into an empty location."""
    archive = f"{fresh_location(spark, 'archive_feeds')}/archive"
    merge_into_archive(read_feeds(spark, base_dir), archive)
    return read_archive(spark, archive)
