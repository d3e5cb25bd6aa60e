"""Exact duplicates by a tree merge of sorted digest runs.

Every input partition becomes one sorted run of text digests. Runs meet in
rounds: each round merges a fixed number of neighbouring runs, keeping one
entry per digest with its surviving id and its count, until one run is left.
A digest that fills a third of the table therefore never sends more than one
entry per run into a merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored

# A text is identified by its SHA-256 digest, confirmed by its length and a second, unrelated hash.
IDENTITY = ["digest", "n_bytes", "check"]


def digest_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id``, the identity of its text, and the number of the run it lies in."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return (docs.select(F.col(id_col).alias("id"), F.unhex(F.sha2(text, 256)).alias("digest"),
                        F.octet_length(text).alias("n_bytes"), F.xxhash64(text).alias("check"),
                        F.spark_partition_id().alias("run"))
            .sortWithinPartitions("digest"))


def merge_runs(runs: DataFrame, keep: str = "smallest", fan_in: int = 16) -> DataFrame:
    """Merge all runs, ``fan_in`` at a time, into one entry per distinct text: ``keep_id`` and ``group_size``."""
    best = {"smallest": F.min, "largest": F.max}[keep]
    left = (runs.agg(F.max("run")).first()[0] or 0) + 1
    merged = runs.groupBy("run", *IDENTITY).agg(best("id").alias("keep_id"), F.count("*").alias("group_size"))
    while left > 1:
        merged = (merged.withColumn("run", F.floor(F.col("run") / fan_in).cast("int"))
                  .groupBy("run", *IDENTITY)
                  .agg(best("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")))
        left = -(-left // fan_in)
    return merged.drop("run")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest",
                     fan_in: int = 16) -> DataFrame:
    """Group documents whose texts are identical, byte for byte.

    Returns one row per input row: the id, ``keep_id`` (the id that stays,
    the ``smallest`` or ``largest`` of the group), ``group_size``, ``kept``
    and ``text_sha256``.

    - A null text counts as an empty one; all empty texts are one group.
    - A null id never stays unless the whole group has none.
    - Rows that repeat both id and text count as copies and share ``kept``,
      since they name the same document.
    - Other columns are ignored, whatever their names. An empty table gives
      an empty result.
    """
    runs = stored(digest_runs(docs, id_col, text_col), "digest-runs")
    # Only texts with copies need looking up; stored, so that the join can split a digest that many rows share.
    groups = stored(merge_runs(runs, keep, fan_in).filter("group_size > 1"), "digest-groups")
    found = runs.join(groups, IDENTITY, "left")
    keep_id = F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return found.select(F.col("id").alias(id_col), keep_id.alias("keep_id"),
                        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                        F.col("id").eqNullSafe(keep_id).alias("kept"),
                        F.lower(F.hex("digest")).alias("text_sha256"))
