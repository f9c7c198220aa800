"""Stored tables go as soon as nothing reads them any more."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from interactome.llm.substring_dedup import repeated_passages
from interactome.plans.conversion import matrix_parts
from interactome.sources.tables import TASK_INPUT, checkpoint_root, discard, materialize


def _folders(spark, name: str) -> set[str]:
    return set(glob.glob(os.path.join(checkpoint_root(spark).removeprefix("file:"), "interactome", f"{name}-*")))


def test_discard_removes_only_the_given_table(spark):
    before = _folders(spark, "numbers")
    gone, kept = (materialize(spark.range(5), "numbers") for _ in range(2))
    assert len(_folders(spark, "numbers") - before) == 2
    discard(gone)
    assert len(_folders(spark, "numbers") - before) == 1 and kept.count() == 5


def test_repeated_passages_keep_only_the_places_they_return(spark):
    steps = ("runs", "held", "found", "banded", "cut", "passages", "places")
    before = {name: _folders(spark, name) for name in steps}
    text = " ".join(f"word{i}" for i in range(60))
    found = repeated_passages(spark.createDataFrame([(1, text), (2, "start " + text), (3, "other words")], "doc_id long, text string"))
    left = {name for name in steps if _folders(spark, name) - before[name]}
    assert "places" in left and not left & {"runs", "held", "banded", "cut", "passages"}
    assert sorted((r.doc_id, r.n_removed) for r in found.collect()) == [(1, 0), (2, 1)]


def test_grouping_a_larger_report_takes_more_tasks(spark):
    # Made-up accessions that hardly compress, so that few rows fill several tasks.
    prey = F.sha2(F.col("id").cast("string"), 512)
    columns = {"source_file": F.lit("f"), "run": F.lit("a"), "accessions": prey, "mol_weight": F.lit("1100"), "quantity": F.lit("5")}
    report = spark.range(400_000).select(*[value.alias(name) for name, value in columns.items()])
    by_cores = "spark.sql.adaptive.coalescePartitions.parallelismFirst"
    before = [spark.conf.get(key) for key in TASK_INPUT]
    spark.conf.set(by_cores, "false")
    try:
        stats = matrix_parts(report).stats
    finally:
        spark.conf.unset(by_cores)
    assert len(stats.inputFiles()) > 1 and stats.count() == 400_000
    assert [spark.conf.get(key) for key in TASK_INPUT] == before
