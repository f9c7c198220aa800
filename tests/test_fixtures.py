"""Hand-built inputs with results worked out by hand, including odd rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from interactome.functions import parse_number, strip_space
from interactome.operators import overlap
from interactome.operators.reshape import split_aligned, split_mismatches
from interactome.plans import conversion
from interactome.plans.conversion import MismatchedGroupsError

REPORT = "source_file string, run string, accessions string, mol_weight string, quantity string"

# Invented report rows covering means, text quantities, splits, null keys and an all-zero row.
F1_ROWS = [
    ("f.tsv", "run1", "P1", "55000", "100"),
    ("f.tsv", "run1", "P1", "55000", "300"),
    ("f.tsv", "run2", "P1", "55000", "Filtered"),
    ("f.tsv", "run2", "P1", "55000", "50"),
    ("f.tsv", "run10", "P2; P3", "22000; 33109.9", "80"),
    ("f.tsv", "run1", "P2", "22110", "10"),
    ("f.tsv", "run2", "P4", "unknown", "7.5"),
    ("f.tsv", "run3", None, "11000", "999"),
    ("f.tsv", None, "P3", "33220", "5"),
    ("f.tsv", "run1", "P5", "109", None),
    ("f.tsv", None, "P6", "44000", "1"),
]

F1_FILE = [
    "#\t#\t#\tExps\trun1\trun10\trun2",
    "#\t#\t#\tBaits\t[INSERT BAIT]\t[INSERT BAIT]\t[INSERT BAIT]",
    "Prey\t#\tLength\tBaitSims\t[INSERT BAIT]\t[INSERT BAIT]\t[INSERT BAIT]",
    "P1\t#\t500.0\t#\t200.0\t0.0\t25.0",
    "P2\t#\t200.5\t#\t10.0\t80.0\t0.0",
    "P3\t#\t301.0\t#\t0.0\t80.0\t0.0",
    "P4\t#\t\t#\t0.0\t0.0\t7.5",
    "P5\t#\t0.0\t#\t0.0\t0.0\t0.0",
]


def _file_lines(folder):
    parts = sorted(f for f in os.listdir(folder) if f.startswith("part-"))
    assert len(parts) == 1
    with open(os.path.join(folder, parts[0]), encoding="utf-8") as f:
        return f.read().split("\n")


def test_report_to_matrix_file_bytes(spark, scratch):
    report = spark.createDataFrame(F1_ROWS, REPORT)
    target = os.path.join(scratch, "matrix")
    lines = conversion.report_to_matrix_file(report, target)
    assert [r.line for r in lines.orderBy("line_no").collect()] == F1_FILE
    assert [r.line_no for r in lines.orderBy("line_no").collect()] == list(range(1, 9))
    assert _file_lines(target) == F1_FILE + [""]
    # Overwriting the target gives the same file.
    conversion.report_to_matrix_file(report, target)
    assert _file_lines(target) == F1_FILE + [""]


def test_conversion_does_not_depend_on_partitioning(spark, scratch):
    report = spark.createDataFrame(F1_ROWS * 3, REPORT).repartition(7)
    lines = conversion.report_to_matrix_file(report, os.path.join(scratch, "m"))
    body = [r.line for r in lines.orderBy("line_no").collect()]
    assert body[:3] == F1_FILE[:3] and body[3] == F1_FILE[3]


def test_mismatched_groups_fail_and_write_nothing(spark, scratch):
    rows = F1_ROWS + [("g.tsv", "run1", "P1;P2", "1", "5")]
    target = os.path.join(scratch, "matrix")
    with pytest.raises(MismatchedGroupsError, match="g.tsv"):
        conversion.report_to_matrix_file(spark.createDataFrame(rows, REPORT), target)
    assert not os.path.exists(target)


def test_quarantine_sets_mismatches_aside(spark, scratch):
    rows = F1_ROWS + [("g.tsv", "run1", "P1;P2", "1", "5"), ("g.tsv", "run1", "P1;P2", "1", "5")]
    target, quarantine = os.path.join(scratch, "m"), os.path.join(scratch, "q")
    lines = conversion.quarantine_mismatched_groups(spark.createDataFrame(rows, REPORT), target, quarantine)
    assert [r.line for r in lines.orderBy("line_no").collect()] == F1_FILE
    bad = spark.read.parquet(quarantine).collect()
    assert len(bad) == 2 and {(r.n_accessions, r.n_weights) for r in bad} == {(2, 1)}


def test_clean_runs_merge(spark, scratch):
    rows = [("f", "x_run1", "P1", "110", "2"), ("f", "run1x_", "P1", "110", "4")]
    lines = conversion.report_to_matrix_file(spark.createDataFrame(rows, REPORT), os.path.join(scratch, "m"), remove="x_")
    got = [r.line for r in lines.orderBy("line_no").collect()]
    assert got[0] == "#\t#\t#\tExps\trun1"
    assert got[3] == "P1\t#\t1.0\t#\t3.0"


def test_keys_are_trimmed_before_grouping(spark, scratch):
    rows = [("f", "run1", " P1", "11000", "1"), ("f", "run1", "P1", "22000", "3")]
    lines = conversion.report_to_matrix_file(spark.createDataFrame(rows, REPORT), os.path.join(scratch, "m"))
    assert [r.line for r in lines.orderBy("line_no").collect()][3:] == ["P1\t#\t150.0\t#\t2.0"]


def test_quoting_and_large_numbers(spark, scratch):
    # Invented accession holding a quote and a tab.
    rows = [("f", "a.raw", 'P"1\tx', "1100", "10000000"), ("f", "001", "P2", "220", "0.0001")]
    lines = conversion.report_to_matrix_file(spark.createDataFrame(rows, REPORT), os.path.join(scratch, "m"))
    got = [r.line for r in lines.orderBy("line_no").collect()]
    assert got[0] == "#\t#\t#\tExps\t001\ta.raw"
    assert got[3] == '"P""1\tx"\t#\t10.0\t#\t0.0\t1.0E7'
    assert got[4] == "P2\t#\t2.0\t#\t1.0E-4\t0.0"


def test_labelled_header(spark, scratch):
    design = spark.createDataFrame(
        [
            (1, "run1", "A", None, dt.datetime(2026, 1, 1)),
            (2, "run2", "B", "C", dt.datetime(2026, 1, 1)),
            (3, "run9", "Z", None, dt.datetime(2026, 1, 1)),
            (4, "run2", "old", None, dt.datetime(2025, 1, 1)),
            (5, "run10", None, None, dt.datetime(2027, 1, 1)),
        ],
        "sample_id long, run string, bait string, bait_sims string, registered_at timestamp",
    ).withColumn("condition", F.lit("bait"))
    lines = conversion.report_to_matrix_file(spark.createDataFrame(F1_ROWS, REPORT), os.path.join(scratch, "m"), design=design)
    got = [r.line for r in lines.orderBy("line_no").collect()]
    assert got[:3] == [
        "#\t#\t#\tExps\trun1\trun10\trun2",
        "#\t#\t#\tBaits\tA\t[INSERT BAIT]\tB",
        "Prey\t#\tLength\tBaitSims\tA\t[INSERT BAIT]\tC",
    ]
    assert got[3:] == F1_FILE[3:]


SPLIT_CASES = [
    (" P1 ", "100", [(" P1 ", "100", 1)]),
    ("P1 ; P2", "1;2", [("P1", "1", 1), ("P2", "2", 2)]),
    ("P1;P1", "1;1", [("P1", "1", 1), ("P1", "1", 2)]),
    ("P1;", "1;", [("P1", "1", 1), ("", "", 2)]),
    ("P1", None, [("P1", None, 1)]),
    (None, None, [(None, None, 1)]),
    ("P1;P2", "1", []),
    ("P1;P2", None, []),
    (None, "1;2", []),
]


@pytest.mark.parametrize("acc, mw, expected", SPLIT_CASES)
def test_split_edge_cases(spark, acc, mw, expected):
    df = spark.createDataFrame([(acc, mw, "q")], "accessions string, mol_weight string, quantity string")
    got = [(r.accessions, r.mol_weight, r.position) for r in split_aligned(df).orderBy("position").collect()]
    assert got == expected
    assert all(r.quantity == "q" for r in split_aligned(df).collect())
    mism = split_mismatches(df).collect()
    assert bool(mism) == (expected == [])


def test_split_other_delimiters_and_three_columns(spark):
    df = spark.createDataFrame([("a|b", "1|2", "x|y")], "c1 string, c2 string, c3 string")
    got = split_aligned(df, ("c1", "c2", "c3"), "|").orderBy("position").collect()
    assert [(r.c1, r.c2, r.c3) for r in got] == [("a", "1", "x"), ("b", "2", "y")]
    dots = spark.createDataFrame([("a.b", "1.2")], "c1 string, c2 string")
    assert [r.c1 for r in split_aligned(dots, ("c1", "c2"), ".").orderBy("position").collect()] == ["a", "b"]


NUMBERS = ["1.5", " 2 ", "1e3", ".5", "5.", "+3", "1.2340e+05"]
NOT_NUMBERS = ["Filtered", "", "NaN", "inf", "1d", "0x1p3", "1,5", "1_000", None]


def test_number_parsing(spark):
    df = spark.createDataFrame([(v,) for v in NUMBERS + NOT_NUMBERS], "v string")
    got = {r.v: r.n for r in df.select("v", parse_number("v").alias("n")).collect()}
    assert [got[v] for v in NUMBERS] == [1.5, 2.0, 1000.0, 0.5, 5.0, 3.0, 123400.0]
    assert all(got[v] is None for v in NOT_NUMBERS)


def test_strip_unicode_space(spark):
    df = spark.createDataFrame([("\t P1　 ",)], "v string")
    assert df.select(strip_space("v")).first()[0] == "P1"


SCORES = "bait string, prey string, score double"
# Invented scores: A, B and C with ties at the cut-off, a null and a NaN.
F5_ROWS = [
    ("A", "p1", 0.9), ("A", "p1", 0.8), ("A", "p2", 0.75), ("A", "p3", 0.7499), ("A", "p4", 0.95), ("A", "p7", 0.85),
    ("B", "p1", 0.8), ("B", "p2", 0.99), ("B", "p5", 0.76), ("B", "p6", None), ("B", "p7", 0.77),
    ("C", "p1", 1.0), ("C", "p5", float("nan")), ("C", "p8", 0.8), ("C", "p9", 0.9),
]


def test_overlap_ranks(spark):
    sets = overlap.prey_sets(overlap.filter_hits(spark.createDataFrame(F5_ROWS, SCORES)))
    ranked = overlap.rank_intersections(overlap.exclusive_intersections(sets), 40).orderBy("rank").collect()
    assert [(r.rank, r.sets, r.degree, r.size) for r in ranked] == [
        (1, "C", 1, 2), (2, "A&B", 2, 2), (3, "A", 1, 1), (4, "B", 1, 1), (5, "A&B&C", 3, 1),
    ]


def test_overlap_set_limit_and_listed_bait(spark):
    scores = spark.createDataFrame(F5_ROWS, SCORES)
    sets = overlap.prey_sets(overlap.filter_hits(scores))
    listed = spark.createDataFrame([("A",), ("B",), ("C",), ("D",)], "bait string")
    ranked, kept = overlap.overlap_table(sets, listed, 2, 40)
    assert [(r.sets, r.size) for r in ranked.orderBy("rank").collect()] == [("A&B", 3), ("A", 1), ("B", 1)]
    assert [(r.bait, r.size) for r in kept.orderBy("rank").collect()] == [("A", 4), ("B", 4)]
    sizes = {r.bait: r.size for r in overlap.set_sizes(sets, listed).collect()}
    assert sizes == {"A": 4, "B": 4, "C": 3, "D": 0}
    matrix = overlap.membership_matrix(sets, listed).collect()
    assert all(r.member == 0 for r in matrix if r.bait == "D")
    unlimited, _ = overlap.overlap_table(sets, listed, None, None)
    assert sum(r.size for r in unlimited.collect()) == 7


def _write(path, text, bom=False):
    with open(path, "w", encoding="utf-8-sig" if bom else "utf-8", newline="") as f:
        f.write(text)


HEADER = "R.FileName\tPG.ProteinAccessions\tPG.MolecularWeight\tPEP.MS1Quantity\tExtra\n"


def test_wide_matrix(spark):
    wide = conversion.build_matrix(spark.createDataFrame(F1_ROWS, REPORT))
    assert wide.columns == ["Prey", "#", "Length", "BaitSims", "run1", "run10", "run2"]
    rows = [tuple(r) for r in wide.collect()]
    assert rows == [
        ("P1", "#", 500.0, "#", 200.0, 0.0, 25.0),
        ("P2", "#", 200.5, "#", 10.0, 80.0, 0.0),
        ("P3", "#", 301.0, "#", 0.0, 80.0, 0.0),
        ("P4", "#", None, "#", 0.0, 0.0, 7.5),
        ("P5", "#", 0.0, "#", 0.0, 0.0, 0.0),
    ]


@pytest.mark.parametrize("runs", [["Length"], ["a", "A"], ["prey"]])
def test_wide_matrix_refuses_clashing_runs(spark, runs):
    rows = [("f", r, "P1", "110", "1") for r in runs]
    with pytest.raises(ValueError, match="clashes"):
        conversion.build_matrix(spark.createDataFrame(rows, REPORT)).collect()


def test_wide_matrix_keeps_dotted_and_numeric_run_names(spark):
    rows = [("f", "a.raw", "P1", "110", "1"), ("f", "001", "P1", "110", "3")]
    wide = conversion.build_matrix(spark.createDataFrame(rows, REPORT))
    assert wide.columns == ["Prey", "#", "Length", "BaitSims", "001", "a.raw"]
    assert tuple(wide.first()) == ("P1", "#", 1.0, "#", 3.0, 1.0)


def test_clean_report_gives_empty_quarantine(spark, scratch):
    target, quarantine = os.path.join(scratch, "m"), os.path.join(scratch, "q")
    lines = conversion.quarantine_mismatched_groups(spark.createDataFrame(F1_ROWS, REPORT), target, quarantine)
    assert [r.line for r in lines.orderBy("line_no").collect()] == F1_FILE
    held = spark.read.parquet(quarantine)
    assert held.count() == 0
    assert {"n_accessions", "n_weights", "run", "accessions"} <= set(held.columns)


def test_derive_baits_rules(spark):
    from interactome.operators.design import derive_baits

    runs = spark.createDataFrame([("b_12_QAB-HA_r1.raw",), ("odd",), ("b_3__r2",)], "run string")
    by_pattern = {r.run: r.bait for r in derive_baits(runs, r"_\d+_([^_]+)_r\d+(\.raw)?$").collect()}
    assert by_pattern == {"b_12_QAB-HA_r1.raw": "QAB-HA", "odd": "[INSERT BAIT]", "b_3__r2": "[INSERT BAIT]"}
    by_function = {r.run: r.bait for r in derive_baits(runs, lambda c: F.upper(F.substring(c, 1, 3))).collect()}
    assert by_function["odd"] == "ODD"
    assert {r.bait for r in derive_baits(runs).collect()} == {"[INSERT BAIT]"}


def test_matrix_file_in_ordered_parts(spark, scratch):
    rows = F1_ROWS + [("f.tsv", f"run{i}", f"Q{i:03d}", "1100", str(i)) for i in range(40)]
    report = spark.createDataFrame(rows, REPORT)
    one, parts = os.path.join(scratch, "one"), os.path.join(scratch, "parts")
    lines = conversion.report_to_matrix_file(report, one)
    conversion.report_to_matrix_file(report, parts, single_file=False)
    names = sorted(f for f in os.listdir(parts) if f.startswith("part-"))
    text = ""
    for name in names:
        with open(os.path.join(parts, name), encoding="utf-8") as f:
            text += f.read()
    assert text.split("\n") == _file_lines(one)
    assert text.split("\n")[:-1] == [r.line for r in lines.orderBy("line_no").collect()]
