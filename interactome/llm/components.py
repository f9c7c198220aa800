"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from interactome.sources.tables import discard, materialize


def _links(a: Column, b: Column, links: DataFrame) -> DataFrame:
    """Each link once, whatever its direction, without loops."""
    return links.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The least node reachable from each linked node, as (node, component).

    ``links`` has the columns ``a`` and ``b``; direction, repeats and loops do not
    matter.  Each step merges every node into the first of its neighbours and itself, in an
    order that is drawn anew, and keeps only the links between merged nodes.  So a step
    has a fraction of the links of the one before, also in long chains, and all steps together
    cost little more than the first.  Nodes without links do not appear.  An empty table gives an empty table.
    """
    # Stored once: a second run of the plan could find other links of the same components.
    left = materialize(_links(F.col("a"), F.col("b"), links.where("a IS NOT NULL AND b IS NOT NULL")), "links")
    steps = []
    while not left.isEmpty():
        drawn = F.lit(len(steps))
        both = left.union(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = both.groupBy("a").agg(F.min_by("b", F.xxhash64("b", drawn)).alias("b"))
        head = F.when(F.xxhash64("b", drawn) < F.xxhash64("a", drawn), F.col("b")).otherwise(F.col("a"))
        heads = materialize(first.select(F.col("a").alias("node"), head.alias("head")), "heads")
        steps.append(heads)
        merged = left.join(heads.select(F.col("node").alias("a"), F.col("head").alias("head_a")), "a")
        merged = merged.join(heads.select(F.col("node").alias("b"), F.col("head").alias("head_b")), "b")
        merged = materialize(_links(F.col("head_a"), F.col("head_b"), merged), "links")
        discard(left)
        left = merged
    if not steps:
        return left.select(F.col("a").alias("node"), F.col("b").alias("component"))
    ends = steps.pop()
    while steps:
        later = ends.select(F.col("node").alias("head"), F.col("head").alias("end"))
        ends = steps.pop().join(later, "head", "left").select("node", F.coalesce("end", "head").alias("head"))
    ends = materialize(ends, "heads")
    return materialize(ends.join(ends.groupBy("head").agg(F.min("node").alias("component")), "head").select("node", "component"), "labels")
