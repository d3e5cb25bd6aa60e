"""Sessions: runs of messages from one phone without a long gap."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .. import schemas as S

K = S.MATCH_KEY
SESSION = ("side", "phone", "session_start", "session_end", "messages", "distinct_keys")


def with_phone(messages: DataFrame) -> DataFrame:
    """Messages that give a phone number; those without belong to no session."""
    return messages.where(F.col("phone") != "")


def sessions(messages: DataFrame, gap_seconds: int) -> DataFrame:
    """One row per session of stored messages, each counted as it stands.

    A message belongs to the session of the one before it, by ``arrival_ts``,
    from the same side and exactly the same phone, if it came less than
    ``gap_seconds`` later.

    Messages are first reduced to their span per phone, match key and stretch
    of time shorter than the gap. Only these spans are put in order, so that
    a phone with very many messages is no more work for its task than the time it covers.
    """
    us, gap_us = F.unix_micros("arrival_ts"), gap_seconds * 1_000_000
    spans = with_phone(messages).groupBy("side", "phone", *K, F.floor(us / gap_us).alias("stretch")).agg(
        F.min("arrival_ts").alias("first"), F.max("arrival_ts").alias("last"), F.count(F.lit(1)).alias("n"))
    in_order = Window.partitionBy("side", "phone").orderBy("first", "last")
    before = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = before.isNull() | (F.unix_micros("first") - F.unix_micros(before) >= gap_us)
    number = F.sum(F.when(F.col("starts"), 1).otherwise(0)).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    return (spans.withColumn("starts", starts).withColumn("session", number)
            .groupBy("side", "phone", "session").agg(
                F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("n").alias("messages"),
                F.count_distinct(*K).alias("distinct_keys"))
            .select(*SESSION))


def closed_sessions(messages: DataFrame, gap_seconds: int, delay: str) -> DataFrame:
    """The same sessions over a stream of messages, each once the watermark has passed its end.

    Messages delivered again within the watermark's ``delay`` count once.
    """
    last_instant = f"{gap_seconds - 1} seconds 999999 microseconds"  # a message exactly one gap later starts anew
    return (with_phone(messages).withWatermark("arrival_ts", delay).dropDuplicatesWithinWatermark(["side", "msg_id"])
            .groupBy(F.session_window("arrival_ts", last_instant), "side", "phone").agg(
                F.min("arrival_ts").alias("session_start"), F.max("arrival_ts").alias("session_end"),
                F.count(F.lit(1)).alias("messages"),
                F.size(F.collect_set(F.struct(*K))).cast("long").alias("distinct_keys"))
            .select(*SESSION))
