"""Scores to ranked overlap tables, for all baits or per bait panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from interactome.operators import overlap as ops
from interactome.sources.tsv import read_score_files
from interactome.sources.sinks import write_table


def scores_to_overlap_table(
    scores: DataFrame,
    target: str | None = None,
    baits: list[str] | None = None,
    threshold: float = ops.DEFAULT_THRESHOLD,
    n_sets: int | None = ops.DEFAULT_SETS,
    n_intersections: int | None = ops.DEFAULT_INTERSECTIONS,
) -> DataFrame:
    """Threshold, keep the largest sets, rank exclusive intersections.

    With ``target`` the ranked table is written to ``<target>/intersections``
    and the kept baits' sizes to ``<target>/set_sizes``.  Returns the ranked
    table (rank, sets, degree, size).
    """
    hits = ops.filter_hits(scores, baits, threshold)
    sets = ops.prey_sets(hits)
    if baits is None:
        listed = ops.clean_scores(scores).select("bait").distinct()
    else:
        listed = scores.sparkSession.createDataFrame([(b,) for b in baits], "bait string")
    ranked, kept = ops.overlap_table(sets, listed, n_sets, n_intersections)
    if target is not None:
        write_table(ranked, f"{target}/intersections")
        write_table(kept, f"{target}/set_sizes")
        ranked = scores.sparkSession.read.parquet(f"{target}/intersections")
    return ranked


def panel_overlap(
    scores: DataFrame,
    panels: DataFrame,
    threshold: float = ops.DEFAULT_THRESHOLD,
    n_sets: int = ops.DEFAULT_SETS,
    n_intersections: int = ops.DEFAULT_INTERSECTIONS,
) -> DataFrame:
    """The default overlap analysis run once per panel, over that panel's baits only.

    All panels are handled by one job: sets are joined to panel membership,
    sizes and the set limit are computed per panel with a partitioned window,
    and intersections are grouped by (panel, combination).  Listed baits
    without hits have size 0 and panels without hits give no rows.
    """
    sets = ops.prey_sets(ops.filter_hits(scores, None, threshold))
    members = panels.select("panel_id", "bait").distinct()
    sizes = sets.groupBy("bait").agg(F.count(F.lit(1)).alias("size"))
    listed = members.join(sizes, "bait", "left").select(
        "panel_id", "bait", F.coalesce("size", F.lit(0)).alias("size")
    )
    w_sets = Window.partitionBy("panel_id").orderBy(F.col("size").desc(), F.col("bait").asc())
    kept = listed.withColumn("_r", F.row_number().over(w_sets)).filter(F.col("_r") <= n_sets)
    panel_sets = kept.select("panel_id", "bait").join(sets, "bait")
    combos = panel_sets.groupBy("panel_id", "prey").agg(F.array_sort(F.collect_list("bait")).alias("baits"))
    counts = combos.groupBy("panel_id", "baits").agg(F.count(F.lit(1)).alias("size")).select(
        "panel_id",
        F.array_join("baits", "&").alias("sets"),
        F.size("baits").cast("int").alias("degree"),
        "size",
    )
    w_rank = Window.partitionBy("panel_id").orderBy(F.col("size").desc(), F.col("degree").asc(), F.col("sets").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w_rank)).filter(F.col("rank") <= n_intersections)
    return ranked.select("panel_id", "rank", "sets", "degree", "size")


def tsv_scores_to_overlap_table(
    spark: SparkSession,
    input_paths: str | list[str],
    target: str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """The overlap analysis from its real entry point: the scorer's result files to the ranked table."""
    return scores_to_overlap_table(read_score_files(spark, input_paths, multi_line), target)
