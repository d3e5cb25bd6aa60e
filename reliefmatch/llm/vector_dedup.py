"""Near-duplicate embeddings by a pivot-permutation index.

A few vectors that lie well apart serve as reference points, the *pivots*: a large group of
near copies supplies one of them, so its members agree on which pivots are near. A vector is
described by its nearest pivots in order of closeness; like vectors see the same
pivots. Every three of a vector's nearest pivots name an inverted list it is entered
in, so vectors that share three pivots or more meet. Two vectors that share more than
three meet several times; the list of their three lowest shared pivots reports them.
Vectors of each length have pivots and lists of their own.

Lists are compared inside tasks, which return one row per vector (how many others it
links to, and the smallest id of its group there), never the pairs. A long list is dealt
into chunks, and every pair of chunks is a piece of work of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import components
from .pieces import by_piece, into_pieces, pairs_within, piece_numbers, smallest_linked, whole_pieces
from .storage import fetched, stored

PIVOTS = 128        # reference points, the only sample the index is fitted to
CANDIDATES = 2048   # vectors they are chosen from
APART = (0.8, 0.9)  # cosine that two pivots stay below; the second where all vectors are much alike
NEAREST = 6         # pivots that describe a vector
SHARED = 3          # pivots two vectors must share to meet
CHUNK = 2048        # rows of a list compared with each other in one piece of work
LISTS = PIVOTS ** SHARED  # numbers of lists for one length of vectors
_PICKS = np.array(list(combinations(range(NEAREST), SHARED)))


def unit_vectors(embeddings: pd.Series) -> np.ndarray:
    """Vectors of one length, scaled to length 1 in double precision."""
    rows = np.vstack(embeddings.to_numpy()).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # the largest component first, so that squares stay finite
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def spread_out(units: np.ndarray) -> np.ndarray:
    """Up to ``PIVOTS`` of the vectors, in their order, without those that are like one already taken."""
    for limit in APART:
        free, taken = np.ones(len(units), dtype=bool), []
        while len(taken) < PIVOTS and free.any():
            taken.append(int(np.argmax(free)))
            free &= units @ units[taken[-1]] < limit
            free[taken[-1]] = False
        if len(taken) >= NEAREST:
            break
    return units[taken]


def choose_pivots(vectors: DataFrame) -> dict[int, np.ndarray]:
    """Reference points that lie apart, for every length of which there are more vectors than ``PIVOTS``.

    They come from the first distinct vectors of a length in the order of a hash of their values.
    """
    length = F.size("embedding")
    common = fetched(vectors.groupBy(length.alias("length")).count().filter(F.col("count") > PIVOTS))["length"]
    first = {int(n): vectors.filter(length == int(n)).select("embedding")
             .orderBy(F.xxhash64("embedding"), "embedding").limit(CANDIDATES) for n in common}
    return {n: spread_out(unit_vectors(fetched(rows)["embedding"])) for n, rows in first.items()}


def nearest_pivots(units: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The numbers of the nearest pivots of each vector, closest first."""
    return np.argsort(-(units @ pivots.T), axis=1, kind="stable")[:, :NEAREST]


def list_keys(nearest: np.ndarray) -> np.ndarray:
    """The inverted lists of each vector, one per three of its nearest pivots; with few pivots, one list for all."""
    if nearest.shape[1] < NEAREST:
        return np.zeros((len(nearest), 1), dtype=np.int64)
    picked = np.sort(nearest, axis=1)[:, _PICKS].astype(np.int64)
    return picked @ (PIVOTS ** np.arange(SHARED, dtype=np.int64)[::-1])


def reporting_list(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For pairs of vectors, given by their nearest pivots, the one shared list that reports the pair."""
    if a.shape[1] < NEAREST:
        return np.zeros(len(a), dtype=np.int64)
    a = np.sort(a, axis=1).astype(np.int64)
    shared = (a[:, :, None] == b[:, None, :]).any(axis=2)
    place = np.cumsum(shared, axis=1)
    key = np.zeros(len(a), dtype=np.int64)
    for k in range(1, SHARED + 1):
        key = key * PIVOTS + a[np.arange(len(a)), np.argmax(shared & (place == k), axis=1)]
    return key


def _link_lists(rows: pd.DataFrame, least: float) -> pd.DataFrame:
    """Links that whole pieces of lists report, for vectors of one length: ``id``, ``links`` and the ``root`` of its group."""
    units, nearest = unit_vectors(rows["embedding"]), np.vstack(rows["nearest"].to_numpy())
    chunk, key = rows["chunk"].to_numpy(), rows["key"].to_numpy()
    ids, copies = rows["id"].to_numpy(), rows["copies"].to_numpy()
    a, b = pairs_within(piece_numbers(rows), lambda i, j: np.einsum("ij,ij->i", units[i], units[j]) >= least,
                        lambda i, j: units[i] @ units[j].T >= least)
    # A piece between two chunks leaves pairs within either of them to other pieces.
    own = (rows["within"].to_numpy()[a] | (chunk[a] != chunk[b])) & (reporting_list(nearest[a], nearest[b]) == key[a] % LISTS)
    a, b = a[own], b[own]
    links = np.bincount(a, copies[b], len(rows)) + np.bincount(b, copies[a], len(rows))
    linked = links > 0
    return pd.DataFrame({"id": ids[linked], "links": links[linked].astype(np.int64),
                         "root": smallest_linked(ids, a, b)[linked]})


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           least_cosine: float = 0.95) -> DataFrame:
    """Link vectors with a cosine of ``least_cosine`` or more and group them.

    Returns one row per input row: the id, ``n_links`` (other rows linked
    directly), ``component_id`` (the smallest id reachable, itself included)
    and ``kept`` (true for that smallest id). Only true links are returned; the
    index finds nearly all of them (see the recall tests).

    - Vectors that are null, empty, zero or hold null or non-finite components
      link with nothing.
    - Vectors of different lengths do not link.
    - Rows that repeat an id and its vector count as copies of each other.
      Other columns are ignored; an empty table gives an empty result.
    """
    v = F.col("embedding")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("embedding"))
    usable = F.coalesce(finite & F.exists(v, lambda x: x != 0), F.lit(False)) & F.col("id").isNotNull()
    same = ["same_1", "same_2"]
    rows = rows.select("id", "embedding", usable.alias("usable"), F.xxhash64("embedding").alias("same_1"),
                       F.xxhash64("embedding", F.lit(1)).alias("same_2"))

    # Equal vectors are one entry of the index, with their number.
    distinct = stored(rows.filter("usable").groupBy(*same)
                      .agg(F.min("id").alias("first"), F.count("*").alias("copies"), F.first("embedding").alias("embedding")),
                      "distinct-vectors")
    pivots = choose_pivots(distinct)

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, same in batch.groupby(batch["embedding"].map(len)):
                nearest = nearest_pivots(unit_vectors(same["embedding"]), pivots.get(length, np.zeros((0, length))))
                yield same.assign(nearest=list(nearest.astype(np.int16)), keys=list(list_keys(nearest) + length * LISTS))

    id_type = vectors.schema[id_col].dataType.simpleString()
    described = stored(distinct.select(F.col("first").alias("id"), "copies", "embedding").mapInPandas(
        describe, f"id {id_type}, copies long, embedding array<double>, nearest array<smallint>, keys array<long>"),
        "described-vectors")
    entries = described.select("id", F.explode("keys").alias("key"))
    pieces = into_pieces(entries, CHUNK, "list-entries").join(described.drop("keys"), "id")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for whole in whole_pieces(batches):
            for _, same in whole.groupby(whole["key"] // LISTS):
                yield _link_lists(same, least_cosine)

    found = stored(by_piece(pieces).mapInPandas(
        compare, f"id {id_type}, links long, root {id_type}"), "vector-links")
    groups = components(found.select(F.col("id").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "first")
    links = found.groupBy(F.col("id").alias("first")).agg(F.sum("links").alias("links"))
    classes = stored(distinct.select(*same, "first", "copies").join(groups, "first", "left").join(links, "first", "left"),
                     "vector-groups")

    joined = rows.drop("embedding").join(classes.withColumn("usable", F.lit(True)), [*same, "usable"], "left")
    component = F.coalesce("root", "first", "id")
    return joined.select(F.col("id").alias(id_col),
                         (F.coalesce(F.col("copies") - 1, F.lit(0)) + F.coalesce("links", F.lit(0))).alias("n_links"),
                         component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))
