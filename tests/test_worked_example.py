"""One small screen, made up for the test, with the result of every check and profile worked out by hand.

Bait A has runs A1 and A2, C1 is a control run and AA1 was never registered.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest

from interactome import jobs

DAY = dt.datetime(2026, 3, 1)
REPORT = "source_file string, landed_at timestamp, run string, accessions string, mol_weight string, quantity string, av_log2_quantity string, genes string, precursor_id string"
ROWS = [
    ("f1", "A1", "P1", "1100", "10", "x1"),
    ("f1", "A1", "P1", "1100", "10", "x1"),
    ("f1", "A1", "P2;P1", "2200;1210", "Filtered", "x2"),
    ("f1", "A2", " P2", "2200", "8", "x3"),
    ("f1", "C1", "P2", "2200", "4", "x3"),
    ("f2", "C1", "P3;P4", "1", "5", "x4"),
    ("f1", "NA", "P5", "550", "7", "x5"),
    ("f1", "AA1", "CON__X", "nan", "1,5", "x6"),
]
DESIGN = [(1, "A1", "A", None, 1, "bait", 1), (2, "A2", "A", None, 2, "bait", 1), (3, "C1", "CTRL", None, 1, "control", 1), (4, "A2", "B", "x", 1, "bait", 0), (5, "Z9", "A", None, 3, "bait", 1)]
SCORES = [("A", "P1", "g2", 0.9), ("A", "P1", "g1", 0.5), ("A ", "P2", None, 0.75), ("B", "P1", "g1", 0.8), ("B", "P2", None, 0.7), ("B", "P3", None, math.nan), ("C", "P1", None, 0.95), ("C", "P2", None, None)]
PANELS = [(1, "first", "A"), (1, "first", "B"), (1, "first", "B"), (2, "second", "none")]

THRESHOLDS = (0.5, 0.55, 0.6, 0.65, 0.7, 0.75, 0.8, 0.85, 0.9, 0.95)
WANT = {
    "control_background_intensity": [("P1", 1, 0, 0.0), ("P2", 1, 1, 4.0), ("CON__X", 1, 0, 0.0)],
    "bait_run_counts": [("A", 2, 2), ("CTRL", 1, 1), ("[INSERT BAIT]", 1, 1)],
    "hit_intensity_profile": [("A", "P1", 2, 1, 10 / 3), ("A", "P2", 2, 2, 4.0), ("B", "P1", 0, 0, None), ("C", "P1", 0, 0, None)],
    "hit_peptide_evidence": [("A", "P1", 1, 1, False), ("A", "P2", 1, 1, False), ("B", "P1", 0, 0, False), ("C", "P1", 0, 0, False)],
    "replicate_correlation": [("A", "A1", "A2", 1, 1, 0, None)],
    "bait_control_fold_change": [("A", "P1", 2, 1, 10 / 3, 0.0, math.log2(13 / 3)), ("A", "P2", 2, 2, 4.0, 4.0, 0.0)],
    "local_control_background": [("P1", "A1", 20 / 3, "C1", 0.0, 20 / 3), ("P2", "A2", 8.0, "C1", 4.0, 4.0)],
    "design_conflicts": [("A2", 2, 2, "A")],
    "design_coverage": [("A1", True, True, 1, 3), ("A2", True, True, 2, 1), ("C1", True, True, 1, 2), ("AA1", True, False, 0, 1), ("Z9", False, True, 1, 0)],
    "run_summary": [("A1", 3, 1, 2, 1), ("A2", 1, 0, 1, 1), ("C1", 2, 0, 1, 2), ("AA1", 1, 1, 1, 1)],
    "repeated_report_rows": [("f1", DAY, "A1", "P1", "1100", "10", None, None, "x1", 2)],
    "reexported_runs": [("C1", 2, DAY, DAY, "f2")],
    "reexport_changes": [("P2", "C1", 4.0, None, None)],
    "unparsable_quantities": [("Filtered", 1), ("1,5", 1)],
    "key_whitespace_variants": [("P2", [" P2", "P2"], 3)],
    "inconsistent_prey_lengths": [("P1", 2, 10.0, 11.0, 31 / 3)],
    "prey_detection_frequency": [("P1", 1, 0.25), ("P2", 3, 0.75), ("CON__X", 1, 0.25)],
    "prey_saturation_curve": [(1, 0.75), (2, 1 / 2 + 5 / 6), (3, 3 / 4 + 1), (4, 2.0)],
    "panel_bait_overlap": [(1, 1, "A", 1, 1), (1, 2, "A&B", 2, 1)],
    "prey_hit_degree": [("P1", 3, "A&B&C"), ("P2", 1, "A")],
    "bait_exclusive_preys": [("A", "P2")],
    "bait_pair_shared_preys": [("A", "B", 1, 2, 1, 0.5), ("A", "C", 1, 2, 1, 0.5), ("B", "C", 1, 1, 1, 1.0)],
    "hit_counts_by_threshold": [(b, t, n) for b, counts in (("A", "2222221110"), ("B", "2222211000"), ("C", "1111111111")) for t, n in zip(THRESHOLDS, map(int, counts))],
    "top_scored_preys_per_bait": [("A", 1, "P1", 0.9), ("A", 2, "P2", 0.75), ("B", 1, "P1", 0.8), ("B", 2, "P2", 0.7), ("C", 1, "P1", 0.95)],
    "duplicate_score_pairs": [("A", "P1", 2, 2, 0.5, 0.9, True, True)],
    "pair_best_scores": [("A", "P1", "g1", 0.9, 2), ("A", "P2", None, 0.75, 1), ("B", "P1", "g1", 0.8, 1), ("B", "P2", None, 0.7, 1), ("B", "P3", None, None, 1), ("C", "P1", None, 0.95, 1), ("C", "P2", None, None, 1)],
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("screen"))
    report = [(f, DAY, run, accessions, weight, quantity, None, None, precursor) for f, run, accessions, weight, quantity, precursor in ROWS]
    design = [(*row, DAY + dt.timedelta(days=day)) for *row, day in DESIGN]
    scores = [(bait, prey, gene, 0.5, 0.5, 0.5, score) for bait, prey, gene, score in SCORES]
    for name, rows, schema in (
        ("peptide_report", report, REPORT),
        ("run_design", design, "sample_id long, run string, bait string, bait_sims string, replicate int, condition string, registered_at timestamp"),
        ("interaction_scores", scores, "bait string, prey string, prey_gene string, abundance double, reproducibility double, specificity double, score double"),
        ("bait_panels", PANELS, "panel_id long, panel_name string, bait string"),
    ):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def _near(row: tuple) -> tuple:
    return tuple(pytest.approx(v) if isinstance(v, float) else v for v in row)


@pytest.mark.parametrize("name", WANT)
def test_job(spark, tables, name):
    got = sorted((tuple(r) for r in getattr(jobs, name)(spark, tables).collect()), key=str)
    assert got == [_near(row) for row in sorted(WANT[name], key=str)]


def test_run_name_cleanup(spark, tables):
    got = {tuple(r) for r in jobs.run_name_cleanup(spark, tables, "A").collect()}
    assert got == {("A1", "1", 2, 3), ("AA1", "1", 2, 1), ("A2", "2", 1, 1), ("C1", "C1", 1, 2)}
