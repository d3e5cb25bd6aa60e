"""Matching with retries and per-minute counts on live feeds.

Each micro-batch of raw deliveries takes one path:

1. Lateness is decided once, by a plain comparison. A delivery's watermark lies one hour below the
   largest arrival time of everything received before it, whatever its side and whether it can be
   decoded.
2. Every payload is decoded once, and the delivery is laid on a shelf: one per hour of arrival for
   usable records, one for late and one for rejected rows. Shelves only ever gain files.
3. When the watermark has closed further windows, the records that can still take part in them are
   taken from their shelves and replayed by the same code as stored feeds (``operators.retry``).

A batch thus writes what it received and what it decided, never the backlog, and reads only the hours
whose windows closed. What it needs to know of earlier batches is small: where the oldest waiting
record lies, and in which window each key last matched, since a match takes all records waiting then.
A hot key is spread over tasks as in the batch replay, because no state is kept per key.

A reading takes all that was stored since the reading before it, so results do not depend on how the
input is split into files. Each batch is one run of the results folder (``sources.results``): its pairs,
expiries, side tables and progress appear together, and a batch repeated after a failure changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from .. import schemas as S
from ..operators import retry
from ..operators.common import observed
from ..operators.decode import decode_feeds
from ..operators.windows import DEFAULT_MAX_ATTEMPTS, DEFAULT_WINDOW_SECONDS, window_index, window_start
from ..sources.results import Run, conform, table_of
from ..sources.tables import read_if_stored, stream_feeds, stream_table
from .runner import require, run_until_caught_up, start

K = S.MATCH_KEY
DELAY_SECONDS = 3600

# What tells deliveries apart and orders them; feeds have neither column and leave both null.
DELIVERY = [T.StructField("delivery_id", T.LongType()), T.StructField("received_ts", T.TimestampType())]
DECIDED = T.StructType([*S.RECORD.fields, DELIVERY[0], T.StructField("outcome", T.StringType()),
                        T.StructField("outcome_w", T.LongType()), T.StructField("final_processed", T.LongType())])
LATE = T.StructType([*S.LIVE_DELIVERIES.fields, T.StructField("watermark", T.TimestampType())])
REFUSED = T.StructType([DELIVERY[0], T.StructField("side", T.StringType()), *S.FEED.fields,
                        T.StructField("reason", T.StringType())])
SHELVED = T.StructType([*S.RECORD.fields, *DELIVERY, T.StructField("watermark", T.TimestampType()),
                        T.StructField("value", T.BinaryType()), T.StructField("reason", T.StringType()),
                        T.StructField("shelf", T.StringType()), T.StructField("batch", T.LongType())])
FIRED = T.StructType([*[T.StructField(c, T.StringType()) for c in K], T.StructField("last_fired", T.LongType())])
PROGRESS = "seen_us long, closed_w long, oldest_w long, fired_in string"


def with_watermark(deliveries: DataFrame, seen_us: int | None = None, delay_seconds: int = DELAY_SECONDS) -> DataFrame:
    """Add each delivery's ``watermark``: the delay below the latest arrival received before it.

    Deliveries with one ``received_ts`` were read together and do not make each
    other late. ``seen_us`` is the latest arrival of earlier batches. The
    running maximum is taken over one row per reading, not over deliveries.
    """
    delay = F.make_interval(secs=F.lit(delay_seconds))
    earlier = F.timestamp_micros(F.lit(seen_us).cast("long"))
    if "received_ts" not in deliveries.columns:  # one reading
        return deliveries.withColumn("watermark", earlier - delay)
    readings = deliveries.groupBy(F.col("received_ts").alias("reading")).agg(F.max("arrival_ts").alias("latest"))
    before = F.max("latest").over(Window.orderBy("reading").rowsBetween(Window.unboundedPreceding, -1))
    marked = readings.select("reading", (F.greatest(before, earlier) - delay).alias("watermark"))
    return deliveries.join(marked, F.col("received_ts").eqNullSafe(F.col("reading")), "left").drop("reading")


def is_late():
    return F.coalesce(F.col("arrival_ts") < F.col("watermark"), F.lit(False))


class Shelves:
    """The decoded deliveries of one live job, by hour of arrival, until their windows close."""

    HOUR = 3600

    def __init__(self, spark: SparkSession, location: str, window_seconds: int):
        self.spark, self.location, self.window_seconds = spark, location, window_seconds

    def put(self, deliveries: DataFrame, batch_id: int) -> dict:
        """Decode a batch of deliveries and lay them on their shelves.

        A repeated batch replaces its own files. Payloads are kept only for late and rejected rows.
        Returns the latest arrival in microseconds (null without deliveries) and which shelves hold rows set aside.
        """
        for column in DELIVERY:
            if column.name not in deliveries.columns:
                deliveries = deliveries.withColumn(column.name, F.lit(None).cast(column.dataType))
        decoded = decode_feeds(deliveries, carry=("delivery_id", "received_ts", "watermark"))
        known_side = F.coalesce(F.col("side").isin(*S.SIDES), F.lit(False))
        reason = F.when(known_side, F.col("reason")).otherwise(F.lit("bad_side"))
        hour = F.floor(F.unix_micros("arrival_ts") / (self.HOUR * 1_000_000)).cast("string")
        shelf = F.when(is_late(), F.lit("late")).when(reason.isNotNull(), F.lit("rejected")).otherwise(hour)
        seen = Observation()
        rows = (decoded.withColumns({"shelf": shelf, "reason": reason, "batch": F.lit(batch_id).cast("long")})
                .observe(seen, F.max(F.unix_micros("arrival_ts")).alias("latest_us"),
                         *[F.coalesce(F.bool_or(F.col("shelf") == kind), F.lit(False)).alias(kind)
                           for kind in ("late", "rejected")])
                .withColumn("value", F.when(F.col("shelf").isin("late", "rejected"), F.col("value"))))
        (conform(rows, SHELVED).hint("rebalance", "shelf").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("shelf", "batch").parquet(self.location))
        return observed(seen, latest_us=None, late=False, rejected=False)

    def read(self, folders: str) -> DataFrame:
        """The shelved rows below the named folders; others are not even listed."""
        reader = self.spark.read.option("basePath", self.location)
        return read_if_stored(self.spark, f"{self.location}/{folders}", SHELVED, reader)

    def arrived(self, first_w: int | None, end_w: int) -> DataFrame:
        """Records that arrived in the windows from ``first_w`` (or the first of all) to before ``end_w``."""
        hours = "[0-9-]*"
        if first_w is not None:
            span = range(first_w * self.window_seconds // self.HOUR, (end_w * self.window_seconds - 1) // self.HOUR + 1)
            hours = "{" + ",".join(map(str, span)) + "}"
        rows = self.read(f"shelf={hours}").withColumn("w", window_index(F.col("arrival_ts"), self.window_seconds))
        within = F.col("w") < end_w
        return rows.where(within if first_w is None else within & (F.col("w") >= first_w))


def _step(spark: SparkSession, out_dir: str, job: str, settle: Callable, window_seconds: int,
          delay_seconds: int) -> Callable[[DataFrame, int], None]:
    """One micro-batch: shelve it, and ``settle`` the windows that it closes."""
    def step(batch: DataFrame, batch_id: int) -> None:
        # The query's id lives in its checkpoint, so a restarted job goes on with its own runs.
        name = f"{job}-{batch.sparkSession.sparkContext.getLocalProperty('sql.streaming.queryId')}"
        run = Run(spark, out_dir, f"{name}-{batch_id:08d}")
        if run.stored:
            return
        before = Row(seen_us=None, closed_w=None, oldest_w=None, fired_in=None)
        if batch_id:
            before = spark.read.schema(PROGRESS).parquet(
                f"{out_dir.rstrip('/')}/{name}-{batch_id - 1:08d}/progress").first()
        shelves = Shelves(spark, f"{out_dir.rstrip('/')}/_waiting/{name}", window_seconds)
        received = shelves.put(with_watermark(batch, before.seen_us, delay_seconds), batch_id)
        for table, shelf, schema in (("late", "late", LATE), ("quarantine", "rejected", REFUSED)):
            rows = (conform(shelves.read(f"shelf={shelf}/batch={batch_id}"), schema) if received[shelf]
                    else spark.createDataFrame([], schema))
            run.write(table, rows)
        seen_us = max((us for us in (received["latest_us"], before.seen_us) if us is not None), default=None)
        after = before
        if seen_us is not None:
            closed_w = (seen_us - delay_seconds * 1_000_000) // (window_seconds * 1_000_000)
            if before.closed_w is None or closed_w > before.closed_w:
                oldest_w = settle(run, shelves, before, closed_w)
                after = Row(seen_us=seen_us, closed_w=closed_w, oldest_w=oldest_w, fired_in=run.location)
        run.write("progress", spark.createDataFrame(
            [(seen_us, after.closed_w, after.oldest_w, after.fired_in)], PROGRESS).coalesce(1))
        run.publish()
    return step


def _settle_matches(window_seconds: int, max_attempts: int) -> Callable:
    """Decide every record whose match or expiry lies in a window that has closed."""
    def settle(run: Run, shelves: Shelves, before: Row, closed_w: int) -> int:
        pool = shelves.arrived(before.oldest_w, closed_w)
        fired = run.spark.createDataFrame([], FIRED)
        if before.fired_in is not None:
            fired = run.spark.read.schema(FIRED).parquet(f"{before.fired_in}/fired")
            last_w = retry.last_window(F.col("w"), F.col("processed"), F.lit(max_attempts))
            pool = pool.join(fired, K, "left").where(
                (F.col("last_fired").isNull() | (F.col("w") > F.col("last_fired"))) & (last_w >= before.closed_w))
        closed, waiting = F.col("outcome_w") < closed_w, Observation()
        outcomes = retry.replay_outcomes(pool, window_seconds, max_attempts).observe(
            waiting, F.min(F.when(~closed, F.col("w"))).alias("oldest_w"))
        decided = run.write("decided", conform(outcomes.where(closed), DECIDED))
        oldest_w = observed(waiting, oldest_w=None)["oldest_w"]
        oldest_w = closed_w if oldest_w is None else oldest_w
        matched = decided.where("outcome = 'matched'").select(*K, F.col("outcome_w").alias("last_fired"))
        run.write("fired", matched.unionByName(fired).groupBy(*K).agg(F.max("last_fired").alias("last_fired"))
                  .where(F.col("last_fired") >= oldest_w))
        run.write_result("matched", retry.replay_pairs(decided, window_seconds))
        run.write_result("unmatched", retry.replay_expired(decided, window_seconds))
        return oldest_w
    return settle


def _settle_counts(window_seconds: int) -> Callable:
    """Count the records of every window that has closed."""
    def settle(run: Run, shelves: Shelves, before: Row, closed_w: int) -> int:
        counts = shelves.arrived(before.closed_w, closed_w).groupBy("w", *K, "side").agg(F.count(F.lit(1)).alias("records"))
        run.write("counts", counts.select(window_start(F.col("w"), window_seconds).alias("window_start"), *K, "side",
                                          "records"))
        return closed_w
    return settle


def _run(deliveries: DataFrame, step: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool) -> None:
    query = start(deliveries, checkpoint, foreach_batch=step, available_now=available_now)
    if available_now:
        run_until_caught_up(query)


MATCH_TABLES = ("decided", "matched", "unmatched", "late", "quarantine")


def run_live_matching(spark: SparkSession, deliveries: DataFrame, out_dir: str, checkpoint_dir: str,
                      window_seconds: int = DEFAULT_WINDOW_SECONDS, max_attempts: int = DEFAULT_MAX_ATTEMPTS,
                      delay_seconds: int = DELAY_SECONDS, available_now: bool = True) -> dict[str, str]:
    """Match a stream of deliveries; the locations of the tables in the results folder ``out_dir``.

    ``matched`` and ``unmatched`` are the result tables in their declared
    columns; batch jobs can append to the same folder. ``decided`` holds each
    matched or expired record with its ids and outcome window, ``late`` and
    ``quarantine`` what was set aside. Restarting with the same
    ``checkpoint_dir`` and ``out_dir`` goes on without loss or repeats.
    """
    require(output=out_dir, checkpoint=checkpoint_dir)
    _run(deliveries, _step(spark, out_dir, "live", _settle_matches(window_seconds, max_attempts), window_seconds,
                           delay_seconds), f"{checkpoint_dir.rstrip('/')}/matching", available_now)
    return {name: table_of(out_dir, name) for name in MATCH_TABLES}


def run_stream_match(spark: SparkSession, affected_path: str, volunteer_path: str, out_dir: str,
                     checkpoint_dir: str, window_seconds: int = DEFAULT_WINDOW_SECONDS,
                     max_attempts: int = DEFAULT_MAX_ATTEMPTS, delay_seconds: int = DELAY_SECONDS,
                     available_now: bool = True) -> dict[str, str]:
    """Live matching over both feed folders (see ``run_live_matching``); a micro-batch is one reading."""
    require(affected_input=affected_path, volunteer_input=volunteer_path, output=out_dir, checkpoint=checkpoint_dir)
    return run_live_matching(spark, stream_feeds(spark, affected_path, volunteer_path), out_dir, checkpoint_dir,
                             window_seconds, max_attempts, delay_seconds, available_now)


def run_log_match(spark: SparkSession, log_path: str, out_dir: str, checkpoint_dir: str,
                  available_now: bool = True) -> dict[str, str]:
    """Live matching over a delivery log, whose ``received_ts`` gives both sides one order."""
    require(input=log_path, output=out_dir, checkpoint=checkpoint_dir)
    return run_live_matching(spark, stream_table(spark, log_path, S.LIVE_DELIVERIES), out_dir, checkpoint_dir,
                             available_now=available_now)


def run_stream_window_counts(spark: SparkSession, affected_path: str, volunteer_path: str, out_dir: str,
                             checkpoint_dir: str, window_seconds: int = DEFAULT_WINDOW_SECONDS,
                             delay_seconds: int = DELAY_SECONDS, available_now: bool = True) -> dict[str, str]:
    """Per-minute record counts per key and side, written as windows close; late rows to a side table."""
    require(affected_input=affected_path, volunteer_input=volunteer_path, output=out_dir, checkpoint=checkpoint_dir)
    _run(stream_feeds(spark, affected_path, volunteer_path),
         _step(spark, out_dir, "counts", _settle_counts(window_seconds), window_seconds, delay_seconds),
         f"{checkpoint_dir.rstrip('/')}/counts", available_now)
    return {name: table_of(out_dir, name) for name in ("counts", "late", "quarantine")}
