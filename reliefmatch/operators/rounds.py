"""One matching round per window, with no carry-over between windows.

Records meet when they share the exact match key ``(city, necessity,
disponibility)`` and the same window. Which sides a window holds is one small
aggregate (combined before the shuffle, so a hot key costs little); joined to the
records, it tells the paired ones from the rest. Every affected x volunteer pair
of a group is emitted -- no capacity, ranking or deduplication -- by an equi-join
of the paired records on ``(key, w)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas as S
from .windows import DEFAULT_MAX_ATTEMPTS, DEFAULT_WINDOW_SECONDS, window_index, window_start

K = S.MATCH_KEY


def with_window(records: DataFrame, window_seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    return records.withColumn("w", window_index(F.col("arrival_ts"), window_seconds))


def split_sides(windowed: DataFrame) -> tuple[DataFrame, DataFrame]:
    a = windowed.where(F.col("side") == S.AFFECTED)
    v = windowed.where(F.col("side") == S.VOLUNTEER)
    return a, v


def pair_sides(a: DataFrame, v: DataFrame, on: list[str]) -> DataFrame:
    """Every affected x volunteer pair sharing the columns ``on``.

    Output columns follow the matched table (key and coordinates from the
    affected side) plus both msg_ids.
    """
    left = a.select(*on, F.col("name").alias("affected_name"), F.col("phone").alias("affected_phone"),
                    F.col("latitude").alias("affected_latitude"), F.col("longitude").alias("affected_longitude"),
                    F.col("msg_id").alias("affected_msg_id"))
    right = v.select(*on, F.col("name").alias("volunteer_name"), F.col("phone").alias("volunteer_phone"),
                     F.col("msg_id").alias("volunteer_msg_id"))
    return left.join(right, on, "inner")


PAIR_COLUMNS = ("window_start", "city", "necessity", "disponibility", "affected_name", "affected_phone",
                "volunteer_name", "volunteer_phone", "affected_latitude", "affected_longitude",
                "affected_msg_id", "volunteer_msg_id")


def window_match(records: DataFrame, window_seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """Pairs within the same key and window, without retries."""
    a, v = split_sides(with_window(records, window_seconds))
    pairs = pair_sides(a, v, [*K, "w"])
    return pairs.withColumn("window_start", window_start(F.col("w"), window_seconds)).select(*PAIR_COLUMNS)


def with_partners(records: DataFrame, window_seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """Add each record's window ``w`` and ``paired``: whether its key and window hold both sides."""
    windowed = with_window(records, window_seconds)
    both = windowed.groupBy(*K, "w").agg((F.min("side") != F.max("side")).alias("paired"))
    return windowed.join(both, [*K, "w"])


def unmatched_side(records: DataFrame, side: str, window_seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """Records of ``side`` whose key and window hold nobody of the other side."""
    lonely = with_partners(records, window_seconds).where((F.col("side") == side) & ~F.col("paired"))
    return lonely.select("msg_id", window_start(F.col("w"), window_seconds).alias("window_start"), *K)


def window_groups(records: DataFrame, window_seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """One row per (key, window) with the sorted msg_ids of each side's records."""
    w = with_window(records, window_seconds)
    grouped = w.groupBy(*K, "w").agg(
        F.array_sort(F.collect_list(F.when(F.col("side") == S.AFFECTED, F.col("msg_id")))).alias("affected_msg_ids"),
        F.array_sort(F.collect_list(F.when(F.col("side") == S.VOLUNTEER, F.col("msg_id")))).alias("volunteer_msg_ids"))
    return grouped.select(window_start(F.col("w"), window_seconds).alias("window_start"), *K,
                          "affected_msg_ids", "volunteer_msg_ids")


SINGLE_ROUND_COLUMNS = ("outcome", "window_start", "city", "necessity", "disponibility",
                        "affected_msg_id", "volunteer_msg_id", "processed")


def unpaired_records(flagged: DataFrame, max_attempts: int = DEFAULT_MAX_ATTEMPTS) -> DataFrame:
    """Unpaired records of one round (from ``with_partners``) with their incremented attempt count and fate.

    Keeps every record column, plus ``w``, the new ``processed`` and ``outcome``
    (``retry`` while attempts remain, else ``expired``).
    """
    return (flagged.where(~F.col("paired")).withColumn("processed", F.col("processed") + 1)
            .withColumn("outcome", F.when(F.col("processed") < max_attempts, F.lit("retry")).otherwise(F.lit("expired"))))


def paired_records(flagged: DataFrame, window_seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """Every pair of one round, from the records ``with_partners`` marks."""
    pairs = pair_sides(*split_sides(flagged.where("paired")), [*K, "w"])
    return pairs.withColumn("window_start", window_start(F.col("w"), window_seconds)).select(*PAIR_COLUMNS)


def single_round(flagged: DataFrame, window_seconds: int = DEFAULT_WINDOW_SECONDS,
                 max_attempts: int = DEFAULT_MAX_ATTEMPTS) -> DataFrame:
    """Pairs, records to retry and expired records of one round, as tagged rows."""
    a, v = (side.select(*K, "w", F.col("msg_id").alias(f"{name}_msg_id")) for side, name in
            zip(split_sides(flagged.where("paired")), (S.AFFECTED, S.VOLUNTEER)))
    pairs = a.join(v, [*K, "w"]).withColumn("outcome", F.lit("matched")).withColumn(
        "processed", F.lit(None).cast("bigint"))
    rest = unpaired_records(flagged, max_attempts)
    for side in S.SIDES:
        rest = rest.withColumn(f"{side}_msg_id", F.when(F.col("side") == side, F.col("msg_id")))
    wanted = [c for c in SINGLE_ROUND_COLUMNS if c != "window_start"]
    return (pairs.select("w", *wanted).unionByName(rest.select("w", *wanted))
            .withColumn("window_start", window_start(F.col("w"), window_seconds)).select(*SINGLE_ROUND_COLUMNS))
