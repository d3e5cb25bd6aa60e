"""Mix sources to target sizes by entropy balancing.

Every document gets an expected number of copies, its *rate*. Among all rates
that bring each source to its target, the ones closest to the documents' prior
rates are wanted (closest in relative entropy, counted per word, so that
neither short nor long texts gain). The solution tilts the priors
exponentially, ``rate = prior * exp(tilt)`` up to the allowed repeats, with one
tilt per source. Newton steps on the dual find the tilts; each step is one
aggregate over the documents' size classes. Rates are then rounded into whole
copies so that the errors of large documents are made up by smaller ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored

CLASS = ["mix_group", "prior", "size"]


def proportional_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, max_repeat: float) -> DataFrame:
    """Targets for groups given as ``(mix_group, group_size)``, one row each.

    The groups in order of ``mix_group`` (by code point, null last) take the
    weights in turn and split ``share`` times the total size by them. No
    target exceeds ``max_repeat`` times its group's size; the excess goes to
    the other groups by weight. Adds ``target``.

    The groups are sorted by how soon they fill up. Each row's ``level`` is
    the amount per unit of weight if all groups before it are full; the first
    group that this level does not fill fixes the level of all later ones.
    """
    turn = F.row_number().over(Window.orderBy(F.col("mix_group").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")).cast("double")
    limit = F.col("group_size") * max_repeat
    order = Window.orderBy("fills_at", F.col("mix_group").asc_nulls_last())
    whole = Window.partitionBy()
    before = F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("group_size").over(whole) * share - before) / weight_left
    return (sizes.withColumn("weight", weight).withColumn("limit", limit)
            .withColumn("fills_at", F.col("limit") / F.col("weight"))
            .withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("fills_at") > F.col("level"), F.col("level"))).over(whole))
            .withColumn("target", F.least("limit", F.col("weight") * F.col("level")))
            .select(*sizes.columns, "target"))


def _key(group):
    """A join key that is never null: null groups form a group of their own."""
    return F.when(group.isNull(), F.lit("")).otherwise(F.concat(F.lit("="), group.cast("string")))


def solve_tilts(classes: DataFrame, targets: DataFrame, max_repeat: float, tolerance: float = 1e-9,
                max_steps: int = 60) -> DataFrame:
    """Newton steps on the dual: one ``tilt`` per group that brings its expected size to the target.

    The expected size is concave in ``exp(tilt)``, so after the first step the
    solution is approached from below and no step overshoots. Only the
    largest remaining gap comes to the driver.
    """
    tilts = targets.select("mix_group", "target", F.lit(0.0).alias("tilt"))
    tilted = F.col("prior") * F.exp("tilt")
    words = F.col("size") * F.col("n")
    for _ in range(max_steps):
        reached = (classes.join(tilts, "mix_group").groupBy("mix_group", "target", "tilt")
                   .agg(F.sum(words * F.least(tilted, F.lit(max_repeat))).alias("reached"),
                        F.sum(F.when(tilted < max_repeat, words * tilted).otherwise(0.0)).alias("slope")))
        gap = F.col("target") - F.col("reached")
        step = F.when(F.col("slope") > 0, F.log(F.greatest(1 + gap / F.col("slope"), F.lit(0.1)))).otherwise(0.0)
        tilts = stored(reached.select("mix_group", "target", (F.col("tilt") + step).alias("tilt"),
                                      (F.abs(gap) / F.greatest("target", F.lit(1.0)) * (step != 0).cast("int"))
                                      .alias("gap")), "mix-tilts")
        if (tilts.agg(F.max("gap")).first()[0] or 0.0) <= tolerance:
            break
    return tilts.select("mix_group", "tilt")


def round_classes(classes: DataFrame, corrections: int = 6) -> DataFrame:
    """Whole copies per size class: every document gets ``whole``, and ``extra_docs`` of the class one more.

    Within a group the classes are visited from the largest size down, and each
    takes what a running total of the fractions has gained by whole numbers.
    That leaves a group at most about half its largest document away from its
    target. Each correction then gives a copy to, or takes one from, documents
    of the largest size that still fits into the words left over.
    """
    group = Window.partitionBy("mix_group")
    order = group.orderBy(F.desc("size"), "prior")
    fraction = F.col("part") * F.col("n")
    upto = F.floor(F.sum(fraction).over(order) + 0.5)
    planned = (classes.withColumn("whole", F.floor("rate")).withColumn("part", F.col("rate") - F.col("whole"))
               .withColumn("upto", upto)
               .withColumn("extra_docs", F.col("upto") - F.coalesce(F.lag("upto").over(order), F.lit(0)))
               .withColumn("extra_docs", F.greatest(F.lit(0), F.least("n", "extra_docs"))))
    left, size = F.col("left"), F.col("size")
    room = F.when(left < 0, F.col("extra_docs")).when(F.col("part") > 0, F.col("n") - F.col("extra_docs")).otherwise(0)
    this = F.struct("size", "prior")
    for _ in range(corrections):
        fits = (size > 0) & (size <= F.abs(left)) & (room > 0)
        change = F.signum(left).cast("long") * F.least(room, F.floor(F.abs(left) / size))
        planned = (planned.withColumn("left", F.sum((fraction - F.col("extra_docs")) * size).over(group))
                   .withColumn("best", F.max(F.when(fits, this)).over(group))
                   .withColumn("extra_docs", F.col("extra_docs") + F.when(this == F.col("best"), change).otherwise(0)))
    return planned.select(*CLASS, "n", "rate", "whole", "extra_docs")


def balanced_copies(docs: DataFrame, targets: DataFrame, id_col: str, group_col: str, size_col: str,
                    prior_col: str | None = None, max_repeat: float = 2.0) -> DataFrame:
    """How many copies of each document a mix takes so that every group comes to its target.

    ``targets`` has ``(mix_group, target)``, one row per value of
    ``group_col``; null is a group of its own. ``prior_col`` holds relative
    prior rates of few distinct values (all 1 if not given). Returns one row
    per input row: id, group, size, ``rate`` (expected copies) and ``copies``,
    never above ``max_repeat`` rounded up.

    - A null size counts as 0 and a null prior as 1; documents of size 0 are
      taken by their rate, which changes no total.
    - Groups without a target are left out of the mix (0 copies).
    - Which documents of a class get the extra copy depends on their ids only,
      so reruns agree. Rows that repeat an id are treated as further documents.
    """
    prior = F.coalesce(F.col(prior_col).cast("double"), F.lit(1.0)) if prior_col else F.lit(1.0)
    sized = stored(docs.select(F.col(id_col).alias("id"), F.col(group_col).alias("grp"),
                               _key(F.col(group_col)).alias("mix_group"), prior.alias("prior"),
                               F.coalesce(F.col(size_col), F.lit(0)).cast("long").alias("size")), "mix-sizes")
    classes = stored(sized.groupBy(*CLASS).agg(F.count("*").alias("n")), "mix-classes")
    targets = targets.select(_key(F.col("mix_group")).alias("mix_group"), F.col("target").cast("double"))
    tilts = solve_tilts(classes, targets, max_repeat)
    rated = classes.join(tilts, "mix_group").withColumn(
        "rate", F.least(F.col("prior") * F.exp("tilt"), F.lit(float(max_repeat))))
    plan = stored(round_classes(rated), "mix-plan")

    # Choosing extra_docs of n like documents: hashed slots of about sqrt(n) documents share them out by
    # running totals, and a rank within the slot picks them, so no task ever ranks a whole class.
    slots = F.greatest(F.ceil(F.sqrt("n")), F.lit(1))
    placed = stored(sized.join(plan, CLASS, "left").withColumn("slot", F.pmod(F.xxhash64("id"), slots)), "mix-slots")
    some = F.col("extra_docs").between(1, F.col("n") - 1)
    held = (placed.filter(some).groupBy(*CLASS, "slot", "n", "extra_docs").agg(F.count("*").alias("held")))
    upto = F.sum("held").over(Window.partitionBy(*CLASS).orderBy("slot"))
    share = F.floor(upto * F.col("extra_docs") / F.col("n")) - F.floor(
        (upto - F.col("held")) * F.col("extra_docs") / F.col("n"))
    quota = held.select(*CLASS, "slot", share.alias("quota"))
    rank = F.row_number().over(Window.partitionBy(*CLASS, "slot").orderBy(F.xxhash64("id", F.lit(1)), "id"))
    # Dealt by slot as well: dealing by class alone would rank a common size in one task.
    chosen = (placed.filter(some).repartition(*CLASS, "slot").withColumn("rank", rank).join(quota, [*CLASS, "slot"])
              .withColumn("copies", F.col("whole") + (F.col("rank") <= F.col("quota")).cast("long")))
    plain = placed.filter(~F.coalesce(some, F.lit(False))).withColumn(
        "copies", F.coalesce(F.col("whole") + F.when(F.col("extra_docs") > 0, 1).otherwise(0), F.lit(0)))
    wanted = [F.col("id").alias(id_col), F.col("grp").alias(group_col), F.col("size"),
              F.coalesce("rate", F.lit(0.0)).alias("rate"), F.col("copies").cast("long").alias("copies")]
    return plain.select(*wanted).unionByName(chosen.select(*wanted))
