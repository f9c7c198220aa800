"""Interaction scores on built matrices and on the stored tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from interactome import jobs
from interactome.operators.scoring import family_scores, interaction_scores

MEANS = "prey string, run string, quantity double, n_obs long"
LENGTHS = "prey string, length double"
LABELS = "run string, bait string, condition string"


def _score(spark, means, lengths, labels):
    rows = interaction_scores(
        spark.createDataFrame(means, MEANS), spark.createDataFrame(lengths, LENGTHS), spark.createDataFrame(labels, LABELS)
    ).collect()
    return {(r.bait, r.prey): r for r in rows}


def test_components_on_a_built_matrix(spark):
    # Invented matrix: bait A in two runs of equal total intensity, bait B in one, one control run.
    labels = [("a1", "A", "bait"), ("a2", "A", "bait"), ("b1", "B", "bait"), ("c1", "CTRL", "control")]
    means = [
        ("only_a", "a1", 10.0, 1), ("only_a", "a2", 10.0, 1),
        ("shared", "a1", 5.0, 1), ("shared", "b1", 5.0, 1), ("shared", "c1", 5.0, 1),
        ("once", "a1", 8.0, 1),
        ("filler", "b1", 100.0, 1), ("filler", "c1", 100.0, 1), ("filler", "a2", 13.0, 1),
    ]
    lengths = [("only_a", 1.0), ("shared", 1.0), ("once", 1.0), ("filler", None)]
    got = _score(spark, means, lengths, labels)
    assert ("CTRL", "shared") not in got
    assert got[("A", "only_a")].specificity == pytest.approx(1.0)
    assert got[("A", "only_a")].reproducibility == pytest.approx(1.0)
    assert got[("A", "once")].reproducibility == pytest.approx(0.0)
    assert got[("B", "shared")].reproducibility == pytest.approx(1.0)
    a_mean, b_mean, c_mean = (5 / 23) / 2, 5 / 105, 5 / 105
    assert got[("A", "shared")].specificity == pytest.approx(a_mean / (a_mean + b_mean + c_mean))
    for r in got.values():
        for v in (r.abundance, r.reproducibility, r.specificity, r.score):
            assert 0.0 <= v <= 1.0 + 1e-12


def test_stored_tables(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    scored = jobs.interaction_scoring(spark, tables)
    bad = scored.filter(
        (F.col("abundance") < 0) | (F.col("abundance") > 1) | (F.col("reproducibility") < 0)
        | (F.col("reproducibility") > 1) | (F.col("specificity") < 0) | (F.col("specificity") > 1)
        | F.col("score").isNull()
    )
    assert bad.count() == 0
    assert scored.select("bait", "prey").distinct().count() == scored.count()


def test_similar_baits_do_not_penalise_each_other(spark):
    # Invented matrix: A and A2 are labelled similar; B is unrelated.
    labels = [("a", "A", "bait", "grpA"), ("a2", "A2", "bait", "grpA"), ("b", "B", "bait", "B")]
    means = [("p", "a", 1.0, 1), ("p", "a2", 1.0, 1), ("p", "b", 1.0, 1)]
    got = {
        (r.bait, r.prey): r
        for r in interaction_scores(
            spark.createDataFrame(means, MEANS),
            spark.createDataFrame([("p", 1.0)], LENGTHS),
            spark.createDataFrame(labels, LABELS + ", bait_sims string"),
        ).collect()
    }
    assert got[("A", "p")].specificity == pytest.approx(0.5)
    assert got[("B", "p")].specificity == pytest.approx(1 / 3)


def test_family_scores_worked_by_hand(spark):
    # Invented matrix of length-1 preys.  A and A2 share a label, C is a control; every run's total is 10.
    labels = [("a1", "A ", "bait", "fam"), ("a2", "A", "bait", "fam"), ("x", "A2", "bait", "fam"), ("b", "B", "bait", "B"), ("c", "C", "control", "C"), ("u", "[INSERT BAIT]", None, "[INSERT BAIT]")]
    means = [("p", "a1", 4.0, 1), ("p", "a2", 4.0, 1), ("p", "x", 8.0, 1), ("p", "b", 2.0, 1), ("p", "c", 4.0, 1), ("p", "u", 9.0, 1), ("zero", "b", 0.0, 1), ("no_length", "b", 5.0, 1)]
    means += [("rest", run, 10.0 - q, 1) for _, run, q, _ in means[:5]]
    lengths = [("p", 1.0), ("rest", 1.0), ("zero", 1.0), ("no_length", 0.0)]
    rows = family_scores(
        spark.createDataFrame(means, MEANS), spark.createDataFrame(lengths, LENGTHS), spark.createDataFrame(labels, LABELS + ", bait_sims string")
    ).collect()
    got = {(r.bait, r.prey): (r.reproducibility, r.abundance, r.specificity, r.score) for r in rows}
    assert set(got) == {(b, p) for b in ("A", "A2", "B") for p in ("p", "rest")} | {("B", "zero")}
    # A is seen beside B (0.2) and the control (0.4) only; A2's 0.8 is left out.
    assert got["A", "p"] == pytest.approx((1.0, 0.4, 0.4, 0.30853 + 0.00596 * 0.4 + 0.68551 * 0.4))
    assert got["A2", "p"] == pytest.approx((0.0, 0.8, 0.8 / 1.4, 0.00596 * 0.8 + 0.68551 * 0.8 / 1.4))
    assert got["B", "p"] == pytest.approx((0.0, 0.2, 0.2 / 1.8, 0.00596 * 0.2 + 0.68551 * 0.2 / 1.8))
    assert got["B", "zero"] == (0.0, 0.0, 0.0, 0.0)
