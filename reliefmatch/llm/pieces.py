"""Comparing the rows of a group inside tasks, whatever the group's size.

Rows that share a key are dealt into chunks, and every pair of chunks is a *piece* of work
of its own. Tasks read whole pieces from sorted batches and return one row per member, never
the pairs, so neither a task nor an exchange grows with the square of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored


def into_pieces(entries: DataFrame, chunk_rows: int, purpose: str) -> DataFrame:
    """Entries ``(id, key)`` whose key occurs more than once, repeated for every piece they belong to.

    Adds ``chunk``, ``piece`` and ``within``: whether the piece compares one
    chunk with itself.
    """
    sizes = stored(entries.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1")
                   .select("key", F.ceil(F.col("n") / chunk_rows).alias("chunks")), purpose)
    shared = stored(entries.join(sizes, "key"), purpose).withColumn("chunk", F.pmod(F.xxhash64("id"), F.col("chunks")))
    return (shared.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)))
            .select("id", "key", "chunk", (F.col("chunk") == F.col("other")).alias("within"),
                    (F.least("chunk", "other") * F.col("chunks") + F.greatest("chunk", "other")).alias("piece")))


def by_piece(rows: DataFrame) -> DataFrame:
    """Rows with a ``key`` and a ``piece``, dealt and sorted so that each piece is read in one go."""
    return rows.repartition("key", "piece").sortWithinPartitions("key", "piece")


def whole_pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Re-cut sorted batches so that no piece is split between two of them."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if batch.empty:
            continue
        last = batch.iloc[-1]
        open_from = int(((batch["key"] != last["key"]) | (batch["piece"] != last["piece"])).sum())
        if open_from:
            yield pd.concat([*held, batch.iloc[:open_from]], ignore_index=True)
            held = []
        held.append(batch.iloc[open_from:])
    if held:
        yield pd.concat(held, ignore_index=True)


def piece_numbers(rows: pd.DataFrame) -> np.ndarray:
    """One number per row, equal for rows of one piece and rising from piece to piece."""
    key, piece = rows["key"].to_numpy(), rows["piece"].to_numpy()
    return np.cumsum((np.diff(key, prepend=key[:1]) != 0) | (np.diff(piece, prepend=piece[:1]) != 0))


def pairs_within(numbers: np.ndarray, near, block, short: int = 32) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers ``a < b`` of all pairs of one piece that are near each other.

    ``near(a, b)`` tells it for two arrays of rows and serves all short pieces
    at once; ``block(rows, others)`` gives a matrix for two slices of a long one.
    """
    starts = np.flatnonzero(np.diff(numbers, prepend=numbers[:1] - 1))
    sizes = np.diff(starts, append=len(numbers))
    found = [(np.zeros(0, dtype=np.int64),) * 2]
    is_short = np.repeat(sizes <= short, sizes)
    for step in range(1, min(short, int(sizes.max(initial=0)))):  # by distance within the piece
        rows = np.flatnonzero((numbers[:-step] == numbers[step:]) & is_short[:-step])
        rows = rows[near(rows, rows + step)]
        found.append((rows, rows + step))
    for start, size in zip(starts[sizes > short], sizes[sizes > short]):
        for at in range(start, start + size, 1024):
            a, b = np.nonzero(block(slice(at, min(at + 1024, start + size)), slice(at, start + size)))
            found.append((at + a[a < b], at + b[a < b]))
    return tuple(np.concatenate(x) for x in zip(*found))


def smallest_linked(ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each row, the smallest id it reaches over the links ``a``-``b`` between rows."""
    root = ids.copy()
    while len(a):
        low = np.minimum(root[a], root[b])
        if (low == root[a]).all() and (low == root[b]).all():
            break
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
    return root
