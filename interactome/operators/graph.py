"""Connected components of the bipartite bait-prey graph of significant pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from interactome.sources.tables import materialize


def bait_prey_components(sets: DataFrame) -> DataFrame:
    """Label every bait and prey with the least bait name of its component.

    Minimum-label propagation on the bipartite graph: each round a prey takes
    the least label of its baits and a bait the least label of its preys; as
    every label is itself a bait, each bait then also takes its label's label
    (pointer jumping), which shortens long chains in few rounds.  Each round is
    a few joins and partial aggregations over the edge list and the bait
    table; the bait labels are written as a table each round to cut the
    lineage, and the loop stops when no label changes.  A bait-prey text coincidence does not merge nodes: the
    two kinds are kept apart.
    """
    edges = materialize(sets.select("bait", "prey").distinct(), "edges")
    bait_label = edges.select("bait").distinct().withColumn("label", F.col("bait"))
    while True:
        prey_label = edges.join(bait_label, "bait").groupBy("prey").agg(F.min("label").alias("label"))
        stepped = edges.join(prey_label, "prey").groupBy("bait").agg(F.min("label").alias("label"))
        jumped = stepped.join(
            stepped.select(F.col("bait").alias("label"), F.col("label").alias("_next")), "label", "left"
        ).select("bait", F.least("label", F.coalesce("_next", "label")).alias("label"))
        new_bait = materialize(jumped, "labels")
        changed = new_bait.join(bait_label.withColumnRenamed("label", "_old"), "bait").filter(
            F.col("label") != F.col("_old")
        ).limit(1).count()
        bait_label = new_bait
        if changed == 0:
            break
    prey_label = edges.join(bait_label, "bait").groupBy("prey").agg(F.min("label").alias("label"))
    nodes = bait_label.select(F.col("bait").alias("node"), F.lit("bait").alias("kind"), "label").unionByName(
        prey_label.select(F.col("prey").alias("node"), F.lit("prey").alias("kind"), "label")
    )
    sizes = nodes.groupBy("label").agg(F.count(F.lit(1)).alias("n_nodes"))
    return nodes.join(sizes, "label").select("node", "kind", F.col("label").alias("component"), "n_nodes")
