"""Quarantine conversion on the stored tables equals the strict conversion of the clean rows."""

from __future__ import annotations

import os

import pytest

from interactome.operators.reshape import SPLIT_MISMATCHES_SQL, split_mismatches
from interactome.plans import conversion
from interactome.sources.tables import clean_report, load_table
from tests.compare import assert_same_lines, duckdb_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_quarantine_equals_strict_conversion_of_clean_rows(spark, data_root, scratch, folder):
    tables = os.path.join(data_root, folder)
    report = load_table(spark, tables, "peptide_report")
    quarantine = os.path.join(scratch, f"q-{folder}")
    lines = conversion.quarantine_mismatched_groups(report, os.path.join(scratch, f"m-{folder}"), quarantine)
    keys = ["source_file", "precursor_id", "run", "accessions", "mol_weight"]
    bad = split_mismatches(clean_report(report)).select(*keys).distinct().toDF(*[f"b_{k}" for k in keys])
    clean = clean_report(report)
    same = None
    for k in keys:
        cond = clean[k].eqNullSafe(bad[f"b_{k}"])
        same = cond if same is None else same & cond
    good = clean.join(bad, same, "left_anti")
    strict = conversion.report_to_matrix_file(good, os.path.join(scratch, f"s-{folder}"))
    assert_same_lines(
        [r.line for r in lines.orderBy("line_no").collect()], [r.line for r in strict.orderBy("line_no").collect()]
    )
    held = spark.read.parquet(quarantine)
    assert held.count() == len(duckdb_rows(tables, SPLIT_MISMATCHES_SQL))
    assert {"n_accessions", "n_weights", "source_file", "landed_at", "genes"} <= set(held.columns)
