"""How the filters of a corpus interact: what each removes, in every order in which they can run.

The documents are reduced to cells: how many of each part of the corpus fail
exactly which filters. From these few numbers every subset of the filters can be
evaluated. A Gray-code walk visits all subsets by switching one filter at a time.
Each cell counts the active filters it fails, so a switch touches the running
number of survivors only where that count leaves or reaches zero. What a filter
removes at some step of some order is then the difference between two stored states.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

COUNTS = ["n", "good", "toxic"]
STEPS = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
         "good_lost long, toxic_lost long, shapley long")


def failure_cells(docs: DataFrame, labels: DataFrame, failures: dict[str, Column], copies: str,
                  part_col: str = "lang") -> DataFrame:
    """Numbers of documents per part and set of failed filters: ``(part, mask, n, good, toxic)``.

    ``failures`` maps the name of each filter to the condition, over the columns
    of ``docs``, under which a document fails it; the conditions may only depend
    on the text. One further filter, named by ``copies``, fails documents whose
    text is that of a document with a smaller ``doc_id`` anywhere in the table.
    Bit ``i`` of the mask stands for the ``i``-th filter, the copies filter being last.
    ``good`` and ``toxic`` count documents labelled with quality 1 and toxic 1.

    A null text counts as empty, a null part as the empty string, and an unknown
    condition as passed. Of rows that share the smallest id and the text, one
    counts as the original. A document labelled more than once has every label given.
    Other columns are ignored. An empty table has no cells.

    Equal texts are counted before they meet, so copies of one text, however
    many, are a few rows when their original is determined.
    """
    mask = F.lit(0)
    for bit, fails in enumerate(failures.values()):
        mask = mask + F.when(fails, F.lit(1 << bit)).otherwise(0)
    text = F.coalesce(F.col("text"), F.lit(""))
    # The conditions see the text without nulls; other columns could clash with names used here.
    judged = (docs.select("doc_id", text.alias("text"), F.coalesce(F.col(part_col), F.lit("")).alias("part"))
              .select("doc_id", "part", mask.alias("mask"), F.unhex(F.sha2("text", 256)).alias("digest")))
    known = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"),
                                         F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    labelled = judged.join(known, "doc_id", "left").fillna(0, ["good", "toxic"])
    alike = labelled.groupBy("digest", "part", "mask", "good", "toxic").agg(
        F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("first_id"))
    # One document of each text is no copy: it lies in the group that holds the smallest id.
    place = F.row_number().over(Window.partitionBy("digest").orderBy(F.col("first_id").asc_nulls_last()))
    original = F.when(place == 1, 1).otherwise(0)
    copy_bit = 1 << len(failures)
    split = alike.withColumn("originals", original).select("part", "good", "toxic", F.inline(F.array(
        F.struct(F.col("mask"), F.col("originals").cast("long").alias("n")),
        F.struct((F.col("mask") + copy_bit).alias("mask"), (F.col("n") - F.col("originals")).alias("n")))))
    return split.groupBy("part", "mask").agg(
        F.sum("n").alias("n"), F.sum(F.col("good") * F.col("n")).alias("good"),
        F.sum(F.col("toxic") * F.col("n")).alias("toxic")).filter("n > 0")


def survivors_by_subset(masks: np.ndarray, counts: np.ndarray, filters: int) -> np.ndarray:
    """What passes each subset of the filters: one row of ``counts`` sums per subset, indexed by its bits."""
    failed = np.zeros(len(masks), dtype=np.int64)  # active filters that each cell fails
    running = counts.sum(axis=0)
    states = np.zeros((1 << filters, counts.shape[1]), dtype=np.int64)
    states[0] = running
    active = 0
    for i in range(1, 1 << filters):
        bit = i & -i  # the Gray code of i differs from that of i - 1 in this bit
        touched = (masks & bit) != 0
        active ^= bit
        if active & bit:
            running = running - counts[touched & (failed == 0)].sum(axis=0)
            failed[touched] += 1
        else:
            failed[touched] -= 1
            running = running + counts[touched & (failed == 0)].sum(axis=0)
        states[active] = running
    return states


def audit_steps(cells: DataFrame, filters: str) -> DataFrame:
    """For every part, order of the filters and step, what that step's filter does.

    ``cells`` come from ``failure_cells``; ``filters`` holds a letter for each
    bit of their masks. ``kept`` is what remains after the step and ``removed``
    what the step takes away, of which ``good_lost`` and ``toxic_lost`` are labelled so.
    ``redundant`` documents fail the filter but were removed earlier;
    ``unique_fails`` fail no other filter. ``shapley`` is what the filter removes
    in all orders together. A part has at most one cell per set of filters.
    """
    def walk(part: pd.DataFrame) -> pd.DataFrame:
        masks, counts = part["mask"].to_numpy(np.int64), part[COUNTS].to_numpy(np.int64)
        states = survivors_by_subset(masks, counts, len(filters))
        failing = {f: int(counts[(masks >> bit) & 1 == 1, 0].sum()) for bit, f in enumerate(filters)}
        alone = {f: int(counts[masks == 1 << bit, 0].sum()) for bit, f in enumerate(filters)}
        rows = []
        for order in permutations(filters):
            active = 0
            for step, f in enumerate(order, 1):
                before, active = states[active], active | 1 << filters.index(f)
                removed, good, toxic = (before - states[active]).tolist()
                rows.append(("".join(order), step, f, int(states[active][0]), removed, failing[f] - removed, alone[f],
                             good, toxic))
        steps = pd.DataFrame(rows, columns=["filter_order", "step", "filter", "kept", "removed", "redundant",
                                            "unique_fails", "good_lost", "toxic_lost"])
        steps["shapley"] = steps.groupby("filter")["removed"].transform("sum")
        return steps.drop(columns="filter").assign(part=part["part"].iloc[0])[[c.split()[0] for c in STEPS.split(", ")]]

    return cells.groupBy("part").applyInPandas(walk, STEPS)
