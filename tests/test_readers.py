"""Export files with unusual fields and names, in batch and as a stream."""

from __future__ import annotations

import os

import pytest

from interactome.operators.overlap import exclusive_intersections

REPORT_HEADER = "R.FileName\tPG.ProteinAccessions\tPG.MolecularWeight\tPEP.MS1Quantity\tPG.AvLog2Quantity\tPG.Genes\tEG.PrecursorId\n"


def test_combinations_whose_names_read_the_same_stay_apart(spark):
    sets = spark.createDataFrame([("A&B", "P1"), ("C", "P1"), ("A", "P2"), ("B&C", "P2"), ("A", "P3"), ("B&C", "P3")], "bait string, prey string")
    assert sorted(tuple(r) for r in exclusive_intersections(sets).collect()) == [("A&B&C", 2, 1), ("A&B&C", 2, 2)]
