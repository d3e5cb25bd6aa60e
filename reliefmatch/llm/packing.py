"""Pack documents into training sequences of fixed length, best fit first.

Documents are visited from the longest down. Each goes into the open sequence with
the least room that still holds it, unless that sequence already has a copy of the
document or its fill of the document's source; then the search moves on to the next
tightest one. Sequences keep both facts as bitmaps, so a test is one ``and``.

How much of a source fills a sequence follows the source's share of all words. Sources
thus stay mixed, while a corpus of few sources, or of one, still packs tightly.

Hashing deals the documents into blocks of a few thousand that are packed side by
side. The last few sequences of a block stay part-filled, which costs well under one
percent, and no block grows with the corpus.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_PIECES = 4096
SPREAD = 2.0  # a sequence has its fill of a source at so many times the source's share of all words


class Sequences:
    """The open sequences of a block, ordered by the room they have left."""

    def __init__(self, capacity: int, per_source: int):
        self.capacity, self.per_source = capacity, per_source
        self.by_room: list[tuple[int, int]] = []           # (room left, sequence number)
        self.clusters: list[int] = []                      # bitmap of duplicate clusters per sequence
        self.full_of: list[int] = []                       # bitmap of sources each sequence has its fill of
        self.held: list[dict[int, tuple[int, int]]] = []   # pieces and words per source and sequence

    def place(self, size: int, source: int, cluster: int, fill: float) -> tuple[int, int]:
        """Put a piece into the tightest compatible sequence; ``source`` and ``cluster`` are single bits.

        ``fill`` is how many words of the source are enough for a sequence.
        Returns the sequence's number and the offset of the piece in it.
        """
        at = bisect_left(self.by_room, (size, -1))
        while at < len(self.by_room):
            room, number = self.by_room[at]
            if not (self.clusters[number] & cluster or self.full_of[number] & source):
                del self.by_room[at]
                break
            at += 1
        else:
            room, number = self.capacity, len(self.clusters)
            self.clusters.append(0)
            self.full_of.append(0)
            self.held.append({})
        self.clusters[number] |= cluster
        pieces, words = self.held[number].get(source, (0, 0))
        self.held[number][source] = pieces + 1, words + size
        if pieces + 1 >= self.per_source and words + size >= fill:
            self.full_of[number] |= source
        insort(self.by_room, (room - size, number))
        return number, self.capacity - room


def _bits(values: pd.Series, shared_only: bool) -> list[int]:
    """A bit for each distinct value; with ``shared_only``, values that occur once need none."""
    codes = pd.factorize(values, use_na_sentinel=False)[0]
    if shared_only:
        counts = np.bincount(codes, minlength=1)
        place = np.cumsum(counts > 1) - 1
        return [1 << int(place[c]) if counts[c] > 1 else 0 for c in codes]
    return [1 << int(c) for c in codes]


def pack_documents(docs: DataFrame, capacity: int = 2048, per_source: int = 2, id_col: str = "doc_id",
                   size_col: str = "size", source_col: str = "source", cluster_col: str = "cluster") -> DataFrame:
    """Assign every part of every document to a training sequence.

    Returns one row per piece: the id, ``piece`` (0, 1, ... within the
    document), ``n_words``, ``sequence_id`` and ``start``, the place of its
    first word in the sequence. A document longer than ``capacity`` fills
    sequences of its own and only its remainder shares one. No sequence
    exceeds ``capacity`` or holds two pieces of one duplicate cluster. None takes
    a further piece of a source of which it holds ``per_source`` pieces and
    ``SPREAD`` times the source's share of the words in its block.

    - A null size counts as 0; such documents take a place but no room.
    - Null sources are one source. A null cluster means no known duplicates.
    - Rows that repeat an id are packed one by one. Other columns are ignored.
    """
    whole = F.greatest(F.coalesce(F.col(size_col), F.lit(0)), F.lit(0)).cast("long")
    last = F.greatest(F.ceil(F.col("whole") / capacity) - 1, F.lit(0))
    pieces = (docs.select(F.col(id_col).alias("id"), whole.alias("whole"), F.col(source_col).alias("source"),
                          F.col(cluster_col).alias("cluster"))
              .withColumn("piece", F.explode(F.sequence(F.lit(0).cast("long"), last)))
              .withColumn("n_words", F.least(F.lit(capacity), F.col("whole") - F.col("piece") * capacity)).drop("whole"))
    blocks = max(1, -(-pieces.count() // BLOCK_PIECES))
    id_type = docs.schema[id_col].dataType.simpleString()

    def pack(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["n_words", "id", "piece"], ascending=[False, True, True], kind="stable")
        missing = block["cluster"].isna().to_numpy()
        clusters = _bits(block["cluster"], shared_only=True)
        words = block.groupby("source", dropna=False)["n_words"].transform("sum")
        fills = SPREAD * capacity * words / max(int(block["n_words"].sum()), 1)
        open_sequences = Sequences(capacity, per_source)
        placed = [open_sequences.place(int(size), source, 0 if alone else cluster, fill)
                  for size, source, cluster, alone, fill in
                  zip(block["n_words"], _bits(block["source"], shared_only=False), clusters, missing, fills)]
        number, start = zip(*placed)
        return block[["id", "piece", "n_words"]].assign(
            sequence_id=np.array(number, dtype=np.int64) * blocks + key[0], start=np.array(start, dtype=np.int64))

    return (pieces.groupBy(F.pmod(F.xxhash64("id", "piece"), F.lit(blocks)).alias("block"))
            .applyInPandas(pack, f"id {id_type}, piece long, n_words long, sequence_id long, start long")
            .withColumnRenamed("id", id_col))
