"""Windowed matching with retries, replayed over stored records.

The rule, per match key, taking windows in order: the pool is the records
carried over plus the window's arrivals, and each pooled record gains one
attempt. If the pool holds both sides, every affected x volunteer pair is
output at that window and the pool empties. Otherwise each record whose prior
attempts ``p`` plus attempts reach the limit ``A`` expires there, and the rest
carry over to the next window.

So a record arriving in window ``w`` is live in windows ``w .. d`` with
``d = w + max(1, A - p) - 1``, and it matches in the first *firing* window
``m >= w`` if ``m <= d``, else expires at ``d``. Everything reduces to finding
the firing windows of each key:

1. Reduce the records to one row per ``(key, w)``: the latest deadline of each
   side's arrivals (a partial aggregate, so each task pre-aggregates before the
   shuffle; a hot key costs no more than any other).
2. Per key, scan those rows in window order: a window fires when both sides
   have a record that arrived after the last firing and is still live. This
   scan carries state across windows (the last firing), which no built-in
   window function expresses when records have different lifetimes, so it is
   a ``mapInArrow`` over the reduced rows, hash-partitioned by key and sorted
   by window: one tight loop per partition, no per-key overhead. A key's rows
   are bounded by the number of windows in the replayed span (43,200 per
   month of one-minute windows), never by the number of records.
3. Join the next firing window back to the records on ``(key, w)`` and derive
   each record's outcome with column arithmetic. Several attempt limits share
   these steps: the scan finds the firing windows of each, and records are
   repeated per limit only after the join.
4. Pairs are an equi-join of the matched affected and volunteer records on
   ``(key, m)``. The output is every pair by definition; adaptive execution
   splits skewed join partitions.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas as S
from ..session import ship_to_workers
from .rounds import PAIR_COLUMNS, pair_sides
from .windows import DEFAULT_MAX_ATTEMPTS, DEFAULT_WINDOW_SECONDS, window_index, window_start

K = S.MATCH_KEY
_NONE = np.iinfo(np.int64).min


def _as_col(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        return F.col(value)
    return F.lit(value)


def last_window(w: Column, processed: Column, limit: Column) -> Column:
    """The last window in which a record from window ``w`` with so many prior attempts can match."""
    return w + F.greatest(F.lit(1).cast("bigint"), limit.cast("bigint") - processed) - 1


def next_firing(da: list, dv: list, w: list, starts: list) -> list:
    """For rows sorted by (key, w), the first firing window ``>= w`` of the same key.

    ``da`` / ``dv`` hold the latest deadline of the affected / volunteer
    arrivals of each (key, window) row (``_NONE`` when that side has none);
    ``starts`` marks the first row of each key. Returns ``_NONE`` where no
    later window of the key fires. A window fires when each side has a record
    that arrived after the key's last firing and is still live.
    """
    n = len(w)
    fires = [False] * n
    run_a = run_v = _NONE
    for i in range(n):
        if starts[i]:
            run_a = run_v = _NONE
        if da[i] > run_a:
            run_a = da[i]
        if dv[i] > run_v:
            run_v = dv[i]
        if run_a >= w[i] and run_v >= w[i]:
            fires[i] = True
            run_a = run_v = _NONE
    nxt = [_NONE] * n
    cur = _NONE
    for i in range(n - 1, -1, -1):
        if fires[i]:
            cur = w[i]
        nxt[i] = cur
        if starts[i]:
            cur = _NONE
    return nxt


def _key_starts(tbl: pa.Table, keys: list[str]) -> np.ndarray:
    """First row of each key in a table sorted by key, compared exactly with Arrow kernels."""
    n = tbl.num_rows
    starts = np.zeros(n, dtype=bool)
    if n == 0:
        return starts
    starts[0] = True
    for k in keys:
        col = tbl.column(k).combine_chunks()
        if n > 1:
            changed = pc.fill_null(pc.not_equal(col.slice(1), col.slice(0, n - 1)), True)
            starts[1:] |= changed.to_numpy(zero_copy_only=False)
    return starts


def _scan(tbl: pa.Table, keys: list[str], fewer: list[int]) -> pa.Table:
    """Next firing windows, one column for each number of attempts ``fewer`` than the deadlines allow."""
    w = tbl.column("w").to_numpy()
    da, dv = (pc.fill_null(tbl.column(c), _NONE).to_numpy() for c in ("da", "dv"))
    windows, starts = w.tolist(), _key_starts(tbl, keys).tolist()
    out = tbl.select([*keys, "w"])
    for i, less in enumerate(fewer):
        a, v = (np.where(d == _NONE, _NONE, np.maximum(w, d - less)).tolist() for d in (da, dv))
        nxt = np.asarray(next_firing(a, v, windows, starts), dtype=np.int64)
        out = out.append_column(f"next_fire_{i}", pa.array(nxt, type=pa.int64(), mask=nxt == _NONE))
    return out


def _scan_partitions(keys: list[str], fewer: list[int]):
    """``mapInArrow`` function: rows arrive sorted by (key, w), in Arrow batches.

    A key's rows can straddle two batches, so the rows of the last key of a
    batch are held back and prepended to the next one. What is held is one
    key's windows, never a whole partition. Keys stay Arrow strings: no
    per-row Python objects are made for them.
    """
    def run(batches):
        carry = None
        for batch in batches:
            tbl = pa.Table.from_batches([batch])
            if carry is not None and carry.num_rows:
                tbl = pa.concat_tables([carry, tbl])
            if tbl.num_rows == 0:
                continue
            last = int(np.flatnonzero(_key_starts(tbl, keys))[-1])
            done, carry = tbl.slice(0, last), tbl.slice(last)
            if done.num_rows:
                yield from _scan(done, keys, fewer).to_batches()
        if carry is not None and carry.num_rows:
            yield from _scan(carry, keys, fewer).to_batches()
    return run


def replay_outcomes(records: DataFrame, window_seconds=DEFAULT_WINDOW_SECONDS,
                    max_attempts=DEFAULT_MAX_ATTEMPTS, scenario: list[str] | None = None) -> DataFrame:
    """Every record with its replayed fate.

    ``window_seconds`` and ``max_attempts`` are numbers or column names (for
    sweeps, where ``scenario`` names the columns that tell runs apart and are
    added to the grouping key). With a list of numbers as ``max_attempts``,
    every record comes once per limit, given in the column ``max_attempts``.
    Input rows need ``side``, ``processed``, the key and ``arrival_ts`` or a
    precomputed window number ``w``; they may be cohorts of interchangeable
    records with a weight ``n``. Added columns: ``w`` (arrival window),
    ``deadline`` (last live window), ``outcome`` (``matched`` / ``expired``),
    ``outcome_w`` (match or expiry window), ``attempts`` (attempts made) and
    ``final_processed`` (prior plus made).
    """
    scenario = list(scenario or [])
    gk = scenario + K
    length = _as_col(window_seconds)
    limits = max_attempts if isinstance(max_attempts, list) else None
    highest = max(limits) if limits else max_attempts
    fewer = [highest - a for a in limits] if limits else [0]
    limit = _as_col(highest)
    r = records if "w" in records.columns else records.withColumn("w", window_index(F.col("arrival_ts"), length))
    r = (r
         .withColumn("deadline", last_window(F.col("w"), F.col("processed"), limit)))

    summary = r.groupBy(*gk, "w").agg(
        F.max(F.when(F.col("side") == S.AFFECTED, F.col("deadline"))).alias("da"),
        F.max(F.when(F.col("side") == S.VOLUNTEER, F.col("deadline"))).alias("dv"))
    out_schema = T.StructType([summary.schema[c] for c in gk] + [
        T.StructField("w", T.LongType()), *[T.StructField(f"next_fire_{i}", T.LongType()) for i in range(len(fewer))]])
    ship_to_workers(records.sparkSession)
    firing = (summary.repartition(*gk).sortWithinPartitions(*gk, "w")
              .mapInArrow(_scan_partitions(gk, fewer), out_schema))

    # Spark takes the firing windows to be as small as the compressed files they come from, and would
    # collect them all in the driver for a broadcast; they grow with the records.
    joined = r.join(firing.hint("merge"), [*gk, "w"], "left")
    if limits:
        runs = F.array(*[F.struct(F.lit(a).cast("bigint").alias("max_attempts"), F.lit(less).cast("bigint").alias("_fewer"),
                                  F.col(f"next_fire_{i}").alias("next_fire"))
                         for i, (a, less) in enumerate(zip(limits, fewer))])
        joined = (joined.select(*r.columns, F.inline(runs))
                  .withColumn("deadline", F.greatest("w", F.col("deadline") - F.col("_fewer"))).drop("_fewer"))
    else:
        joined = joined.withColumnRenamed("next_fire_0", "next_fire")
    matched = F.col("next_fire").isNotNull() & (F.col("next_fire") <= F.col("deadline"))
    outcome_w = F.when(matched, F.col("next_fire")).otherwise(F.col("deadline"))
    return (joined
            .withColumn("outcome", F.when(matched, F.lit("matched")).otherwise(F.lit("expired")))
            .withColumn("outcome_w", outcome_w)
            .withColumn("attempts", F.col("outcome_w") - F.col("w") + 1)
            .withColumn("final_processed", F.col("processed") + F.col("attempts"))
            .drop("next_fire"))


def cohorts(records: DataFrame, w: Column, extra: list[str] | None = None) -> DataFrame:
    """Records reduced to interchangeable cohorts ``(key, w, side, processed, n)``.

    Records sharing key, arrival window, side and prior attempts share a fate,
    so counting jobs replay cohorts instead of records: far fewer rows to
    expand for sweeps and pool sizes, pre-aggregated before the shuffle.
    """
    extra = list(extra or [])
    return (records.withColumn("w", w)
            .groupBy(*extra, *K, "w", "side", "processed")
            .agg(F.count(F.lit(1)).alias("n")))


def replay_pairs(outcomes: DataFrame, window_seconds=DEFAULT_WINDOW_SECONDS,
                 scenario: list[str] | None = None) -> DataFrame:
    """Every affected x volunteer pair formed under the replay, with both msg_ids."""
    scenario = list(scenario or [])
    m = outcomes.where(F.col("outcome") == "matched")
    a = m.where(F.col("side") == S.AFFECTED)
    v = m.where(F.col("side") == S.VOLUNTEER)
    pairs = pair_sides(a, v, [*scenario, *K, "outcome_w"])
    return pairs.withColumn("window_start", window_start(F.col("outcome_w"), _as_col(window_seconds))).select(
        *scenario, *PAIR_COLUMNS)


UNMATCHED_OUT = ("type", "timestamp", "name", "phone", "category", "message", "necessity", "city",
                 "disponibility", "processed", "affected_latitude", "affected_longitude",
                 "expired_window_start", "msg_id")


def replay_expired(outcomes: DataFrame, window_seconds=DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """Records that used their last attempt, in the unmatched table's shape plus window and msg_id."""
    e = outcomes.where(F.col("outcome") == "expired")
    return e.select(
        F.col("side").alias("type"), "timestamp", "name", "phone", "category", "message", "necessity", "city",
        "disponibility", F.col("final_processed").alias("processed"),
        F.col("latitude").alias("affected_latitude"), F.col("longitude").alias("affected_longitude"),
        window_start(F.col("outcome_w"), _as_col(window_seconds)).alias("expired_window_start"), "msg_id")


def _weighted(cond: Column, weight: Column) -> Column:
    return F.coalesce(F.sum(F.when(cond, weight)), F.lit(0)).cast("bigint")


def side_totals(outcomes: DataFrame, group: list[str]) -> DataFrame:
    """Per group: pairs and matched / expired records per side, without materialising pairs.

    One aggregate per (group, key, firing window) gives each side's matched
    counts there; the pairs of a firing window are the product of its two
    matched counts, so a second, small aggregate finishes the job. Expired
    records form no pairs and are counted per group in the same aggregate.
    The outcomes are read once. Rows may be weighted cohorts (column ``n``).
    """
    weight = F.col("n") if "n" in outcomes.columns else F.lit(1)
    matched = F.col("outcome") == "matched"
    is_a, is_v = F.col("side") == S.AFFECTED, F.col("side") == S.VOLUNTEER
    firing = [F.when(matched, F.col(c)).alias(f"_{c}") for c in (*K, "outcome_w") if c not in group]
    per_window = outcomes.groupBy(*group, *firing).agg(
        _weighted(matched & is_a, weight).alias("am"), _weighted(matched & is_v, weight).alias("vm"),
        _weighted(~matched & is_a, weight).alias("ae"), _weighted(~matched & is_v, weight).alias("ve"))
    return per_window.groupBy(*group).agg(
        F.sum(F.col("am") * F.col("vm")).cast("bigint").alias("pairs"),
        F.sum("am").cast("bigint").alias("affected_matched"),
        F.sum("vm").cast("bigint").alias("volunteer_matched"),
        F.sum("ae").cast("bigint").alias("affected_expired"),
        F.sum("ve").cast("bigint").alias("volunteer_expired"))
