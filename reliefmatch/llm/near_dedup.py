"""Near-duplicate texts by SuperMinHash signatures, banding, verification and union-find.

A text is the set of its word shingles. Every shingle ranks the slots of the
signature by a random permutation of its own, and a slot keeps the lowest rank it
is given. Ranks come level by level, and a text is done at the first level that can
no longer lower any slot, so long texts need a single pass. Because the ranks of a
shingle are a permutation rather than independent draws, the signatures vary less
than those of plain MinHash.

Texts that agree on a band of slots share a *bucket*. Within a bucket, short sketches of
the signatures tell texts that may be alike from those that only share a passage; texts
joined that way form a *family*. Families are small and close, and within each all
texts are compared by their full shingle sets. Both steps work inside tasks and return
one row per text, never the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import components
from .pieces import by_piece, into_pieces, pairs_within, piece_numbers, smallest_linked, whole_pieces
from .storage import stored

# A pair at the threshold shares no band with a probability of 2e-5 (80 %) and 4e-8 (85 %).
BANDS, BAND_SLOTS = 36, 6
SLOTS = BANDS * BAND_SLOTS
# Slots whose last byte is compared within buckets, and how far below the threshold their agreement may fall:
# a pair at the threshold falls so far with a probability below 1e-7.
SKETCH, MARGIN = 96, 0.2
BUCKET_CHUNK, FAMILY_CHUNK = 2048, 512

_STEP = 0x9E3779B97F4A7C15
_ODD = np.uint64(_STEP)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others (xor-shift and multiply)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles_of(text: str | None, words: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of a text.

    Words lie between white space; ASCII capitals are lowered. A text with
    fewer words than a shingle needs is one shingle as a whole.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return np.zeros(0, dtype=np.uint64)
    hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in found], dtype=np.uint64)
    length = min(words, len(found))
    joined = np.full(len(found) - length + 1, length, dtype=np.uint64)
    for k in range(length):
        joined = _mix(joined * _ODD + hashes[k:len(found) - length + 1 + k])
    return np.unique(joined)


def signature_of(shingles: np.ndarray) -> np.ndarray:
    """SuperMinHash: per slot the lowest (level, random rank) that any shingle gives it."""
    slots = np.full(SLOTS, np.iinfo(np.uint64).max, dtype=np.uint64)
    order = None
    rows = np.arange(len(shingles))
    for level in range(SLOTS if len(shingles) else 0):
        drawn = _mix(shingles + np.uint64((level + 1) * _STEP % (1 << 64)))
        pick = level + ((drawn >> np.uint64(32)) % np.uint64(SLOTS - level)).astype(np.int64)
        if level == 0:
            slot = first = pick
        else:
            if order is None:  # each shingle's permutation, as far as it is shuffled
                order = np.tile(np.arange(SLOTS, dtype=np.uint8), (len(shingles), 1))
                order[rows, first] = 0
                order[:, 0] = first
            slot = order[rows, pick].astype(np.int64)
            order[rows, pick] = order[:, level]
            order[:, level] = slot
        np.minimum.at(slots, slot, np.uint64(level << 32) | (drawn & np.uint64(0xFFFFFFFF)))
        if slots.max() < np.uint64((level + 1) << 32):
            break
    return slots


def bands_of(signature: np.ndarray) -> np.ndarray:
    """One bucket key per band."""
    parts = signature.reshape(BANDS, BAND_SLOTS)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for k in range(BAND_SLOTS):
        keys = _mix(keys * _ODD + parts[:, k])
    return keys.view(np.int64)


def _signatures(docs: DataFrame, words: int) -> DataFrame:
    """Per text: the size of its set, two sums that identify the set, its bucket keys and its sketch."""
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text in batch["text"]:
                shingles = shingles_of(text, words)
                identity = np.array([shingles.sum(dtype=np.uint64), _mix(shingles * _ODD).sum(dtype=np.uint64)])
                signature = signature_of(shingles)
                out.append((len(shingles), *identity.astype(np.uint64).view(np.int64), bands_of(signature),
                            signature[:SKETCH].astype(np.uint8).tobytes()))
            columns = ["n_shingles", "set_1", "set_2", "bands", "sketch"]
            yield batch[["id"]].assign(**dict(zip(columns, map(list, zip(*out)) if out else [[]] * 5)))

    return docs.mapInPandas(sign, f"id {docs.schema['id'].dataType.simpleString()}, n_shingles long, set_1 long, "
                                  "set_2 long, bands array<long>, sketch binary")


def _alike(rows: pd.DataFrame, least: float) -> pd.DataFrame:
    """Whole pieces of buckets: every text whose sketch comes near another, with the smallest id of those it reaches."""
    sketches = np.frombuffer(b"".join(rows["sketch"]), dtype=np.uint8).reshape(len(rows), SKETCH)
    agree = least * SKETCH

    def block(i: slice, j: slice) -> np.ndarray:
        same = np.zeros((i.stop - i.start, j.stop - j.start), dtype=np.uint8)
        for slot in range(SKETCH):
            same += sketches[i, slot, None] == sketches[None, j, slot]
        return same >= agree

    a, b = pairs_within(piece_numbers(rows), lambda i, j: (sketches[i] == sketches[j]).sum(axis=1) >= agree, block)
    ids = rows["id"].to_numpy()
    root = smallest_linked(ids, a, b)
    return pd.DataFrame({"a": ids, "b": root})[root != ids].drop_duplicates()


def _linked(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> pd.DataFrame:
    """Texts compared by their full sets: each linked one with the smallest id it reaches."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # Shingles that all texts share add the same to every pair, and those of one text nothing.
    shared = np.full((len(sets), len(sets)), float((count == len(sets)).sum()), dtype=np.float32)
    telling = np.flatnonzero((count > 1) & (count < len(sets)))
    place = np.full(len(count), -1)
    place[telling] = np.arange(len(telling))
    column = place[column]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    for start in range(0, len(telling), 4096):
        part = slice(*np.searchsorted(column, [start, start + 4096]))
        holds = np.zeros((len(sets), 4096), dtype=np.float32)
        holds[owner[part], column[part] - start] = 1
        shared += holds @ holds.T
    together = sizes[:, None] + sizes[None, :] - shared.astype(np.int64)
    a, b = np.nonzero(np.triu(100 * shared.astype(np.int64) >= percent * together, 1))
    root = smallest_linked(ids, a, b)
    return pd.DataFrame({"a": ids, "b": root})[root != ids]


def _family_links(texts: DataFrame, families: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between the texts of each family ``(id, key)``, as ``(a, b)``."""
    def collect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[["id"]].assign(shingles=[shingles_of(t, words).view(np.int64) for t in batch["text"]])

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for whole in whole_pieces(batches):
            for _, rows in whole.groupby(piece_numbers(whole)):
                yield _linked(rows["id"].to_numpy(), list(rows["shingles"]), percent)

    id_type = texts.schema["id"].dataType.simpleString()
    sets = stored(texts.join(families.select("id"), "id", "left_semi")
                  .mapInPandas(collect, f"id {id_type}, shingles array<long>"), "shingle-sets")
    pieces = into_pieces(families, FAMILY_CHUNK, "families").join(sets, "id")
    return by_piece(pieces).select("id", "key", "piece", "shingles").mapInPandas(compare, f"a {id_type}, b {id_type}")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                    percent: int = 80) -> DataFrame:
    """Group texts that share at least ``percent`` of their ``words``-word shingles (Jaccard similarity).

    Returns one row per input row: the id, ``n_shingles``, ``component_id``
    (the smallest id reachable over links, itself included) and ``kept``, true
    for that smallest id.

    - A text without words has no shingles and links with nothing.
    - Rows that repeat an id are one document: they share its links.
    - A null id links with nothing and is its own group. Other columns are
      ignored; an empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    signed = stored(_signatures(texts, words), "signatures")

    # Equal sets link at once, and only the smallest id of each goes on.
    identity = ["set_1", "set_2", "n_shingles"]
    usable = signed.filter("n_shingles > 0 and id is not null")
    equal = stored(usable.groupBy(*identity).agg(F.min("id").alias("first"), F.count("*").alias("n"))
                   .filter("n > 1").drop("n"), "equal-sets")
    copies = stored(usable.select("id", *identity).join(equal, identity).filter("id != first")
                    .select(F.col("id").alias("a"), F.col("first").alias("b")), "copies")

    single = usable.join(copies.select(F.col("a").alias("id")), "id", "left_anti")
    buckets = into_pieces(single.select("id", F.explode("bands").alias("key")), BUCKET_CHUNK, "buckets")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for whole in whole_pieces(batches):
            yield _alike(whole, percent / 100 - MARGIN)

    id_type = texts.schema["id"].dataType.simpleString()
    alike = stored(by_piece(buckets.select("id", "key", "piece").join(usable.select("id", "sketch"), "id"))
                   .mapInPandas(compare, f"a {id_type}, b {id_type}").distinct(), "alike")
    families = components(alike).select(F.col("node").alias("id"), F.col("root").alias("key"))
    links = stored(copies.unionByName(_family_links(texts, families, words, percent)), "links")
    groups = components(links)
    component = F.coalesce("root", "id")
    return (signed.select("id", "n_shingles").join(groups.withColumnRenamed("node", "id"), "id", "left")
            .select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                    F.col("id").eqNullSafe(component).alias("kept")))
