"""Stateless and aggregate streaming jobs: decoding, registration intake, phone search, map centre."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas as S
from ..operators import registration as R
from ..operators.decode import decode_feeds, records_of, rejects_of
from ..operators.sessions import closed_sessions
from ..plans.serving import alert_center, phone_counts
from ..sources.phone_files import rows_of_phones
from ..sources.tables import stream_feeds, stream_table
from .runner import require, run_until_caught_up, start


def run_stream_decode(spark: SparkSession, affected_path: str, volunteer_path: str, out_dir: str,
                      checkpoint_dir: str, max_files_per_trigger: int | None = None,
                      available_now: bool = True) -> dict[str, str]:
    """Decode both feeds continuously: records to ``<out>/records``, rejects to ``<out>/quarantine``.

    Two file-sink queries over the same decoded stream, each with its own
    checkpoint: the file sink's commit log makes each exactly-once, and every
    feed row satisfies exactly one of the two filters.
    """
    require(affected_input=affected_path, volunteer_input=volunteer_path, output=out_dir,
            checkpoint=checkpoint_dir)
    out, ck = out_dir.rstrip("/"), checkpoint_dir.rstrip("/")
    loc = {"records": f"{out}/records", "quarantine": f"{out}/quarantine"}
    decoded = decode_feeds(stream_feeds(spark, affected_path, volunteer_path, max_files_per_trigger))
    queries = [start(records_of(decoded), f"{ck}/records", path=loc["records"], available_now=available_now),
               start(rejects_of(decoded), f"{ck}/quarantine", path=loc["quarantine"], available_now=available_now)]
    if available_now:
        for q in queries:
            run_until_caught_up(q)
    return loc


def run_stream_sessions(spark: SparkSession, affected_path: str, volunteer_path: str, out_dir: str, checkpoint_dir: str,
                        gap_seconds: int, delay: str = "1 hour", max_files_per_trigger: int | None = None,
                        available_now: bool = True) -> str:
    """Sessions of messages from one phone, appended to ``<out>/sessions`` once they have closed."""
    require(affected_input=affected_path, volunteer_input=volunteer_path, output=out_dir, checkpoint=checkpoint_dir)
    feeds = stream_feeds(spark, affected_path, volunteer_path, max_files_per_trigger)
    messages = records_of(decode_feeds(feeds), ("side", "msg_id", "arrival_ts", "phone", *S.MATCH_KEY))
    out = f"{out_dir.rstrip('/')}/sessions"
    q = start(closed_sessions(messages, gap_seconds, delay), f"{checkpoint_dir.rstrip('/')}/sessions", path=out,
              available_now=available_now)
    if available_now:
        run_until_caught_up(q)
    return out


def run_stream_registration_intake(spark: SparkSession, registrations_path: str, out_dir: str,
                                   checkpoint_dir: str, max_files_per_trigger: int | None = None,
                                   available_now: bool = True) -> dict[str, str]:
    """Registration intake on a stream of submissions.

    Accepted messages are appended to ``<out>/messages/topic=<topic>`` in the
    feeds' layout (readable as feeds) with the normalised fields alongside;
    rejected submissions with their reason to ``<out>/rejects``.
    """
    require(input=registrations_path, output=out_dir, checkpoint=checkpoint_dir)
    out, ck = out_dir.rstrip("/"), checkpoint_dir.rstrip("/")
    loc = {"messages": f"{out}/messages", "rejects": f"{out}/rejects"}
    regs = stream_table(spark, registrations_path, S.REGISTRATIONS, max_files_per_trigger)
    accepted, rejected = R.intake(regs)
    published = accepted.select(*R.INTAKE_COLUMNS, F.col("reg_id").alias("msg_id"),
                                F.col("submitted_ts").alias("arrival_ts"),
                                F.col("payload").cast("binary").alias("value"))
    queries = [start(published, f"{ck}/messages", path=loc["messages"], partition_by=["topic"],
                     available_now=available_now),
               start(rejected, f"{ck}/rejects", path=loc["rejects"], available_now=available_now)]
    if available_now:
        for q in queries:
            run_until_caught_up(q)
    return loc


def run_stream_phone_search(spark: SparkSession, lookups_path: str, filed_dir: str, out_dir: str, checkpoint_dir: str,
                            max_files_per_trigger: int | None = None, available_now: bool = True) -> str:
    """Answer phone searches as they arrive, from the result tables filed by phone (``sources.phone_files``).

    Each micro-batch of searches is answered like a stored table of searches,
    but opens only the drawers of its phones. Runs filed in the meantime are
    seen by the next batch. Answers go to a folder named by the batch's number, so
    a repeated batch replaces its answers.
    """
    require(input=lookups_path, filed=filed_dir, output=out_dir, checkpoint=checkpoint_dir)
    lookups = stream_table(spark, lookups_path, S.PHONE_LOOKUPS, max_files_per_trigger)

    def answer(batch: DataFrame, batch_id: int) -> None:
        phones = batch.select("phone_input").where("phone_input != ''")
        matched, expired = (rows_of_phones(spark, filed_dir, name, phones).select(F.col("filed_phone").alias("__phone"))
                            for name in ("matched", "unmatched"))
        phone_counts(batch, matched, expired).write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/batch_id={batch_id}")

    q = start(lookups, f"{checkpoint_dir.rstrip('/')}/search", foreach_batch=answer, available_now=available_now)
    if available_now:
        run_until_caught_up(q)
    return out_dir


def run_stream_alert_center(spark: SparkSession, expired_log_path: str, out_dir: str, checkpoint_dir: str,
                            max_files_per_trigger: int | None = None, available_now: bool = True) -> str:
    """Keep the alert-map centre current while expired records are appended.

    A running global aggregate (count and coordinate sums) kept in the state
    store; every micro-batch overwrites the one-row result, which is
    idempotent, so a replayed batch cannot double count.
    """
    require(input=expired_log_path, output=out_dir, checkpoint=checkpoint_dir)
    expired = stream_table(spark, expired_log_path, S.UNMATCHED, max_files_per_trigger)
    located = expired.where(F.col("affected_latitude").isNotNull() & F.col("affected_longitude").isNotNull())
    centre = alert_center(located)

    def overwrite(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_dir)

    q = start(centre, f"{checkpoint_dir.rstrip('/')}/centre", output_mode="complete",
              foreach_batch=overwrite, available_now=available_now)
    if available_now:
        run_until_caught_up(q)
    return out_dir
