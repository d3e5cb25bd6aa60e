"""Groups of linked rows: union-find over a distributed table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import materialize


def _flattened(parents: DataFrame) -> DataFrame:
    """Point every node at the root of its tree, halving all paths in each step."""
    while True:
        above = parents.select(F.col("node").alias("root"), F.col("root").alias("above"))
        jumped = materialize(parents.join(above, "root").select("node", F.col("above").alias("root"),
                                                           (F.col("above") != F.col("root")).alias("moved")), "paths")
        parents = jumped.drop("moved")
        if jumped.filter("moved").isEmpty():
            return parents


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach, as ``(node, root)``.

    ``links`` has columns ``a`` and ``b`` and may repeat pairs or hold them in
    either order. Every node hooks onto its smallest neighbour, the trees are
    flattened, and links between different roots go into the next round. Each
    round at least halves the trees that can still grow.
    """
    edges, labels = links.select("a", "b").filter("a != b"), None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        parents = _flattened(materialize(both.groupBy(F.col("a").alias("node"))
                                    .agg(F.least("node", F.min("b")).alias("root")), "parents"))
        if labels is None:
            labels = parents
        else:
            moved = parents.select(F.col("node").alias("root"), F.col("root").alias("above"))
            labels = materialize(labels.join(moved, "root", "left")
                            .select("node", F.coalesce("above", "root").alias("root")), "labels")
        ends = [parents.select(F.col("node").alias(c), F.col("root").alias(f"root_{c}")) for c in ("a", "b")]
        edges = materialize(edges.join(ends[0], "a").join(ends[1], "b").filter("root_a != root_b")
                       .select(F.col("root_a").alias("a"), F.col("root_b").alias("b")).distinct(), "links-left")
        if edges.isEmpty():
            return labels
