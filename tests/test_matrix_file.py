"""Matrix files with hand-typed baits, read back and checked."""

from __future__ import annotations

import pytest

from interactome.sources.matrix_file import read_matrix_file

# An invented file of two runs, one of them without a bait yet.
HEADER = "#\t#\t#\tExps\tr1\tr2\n#\t#\t#\tBaits\tB \t[INSERT BAIT]\nPrey\t#\tLength\tBaitSims\tfam\tr2\n"


def _read(spark, folder, body):
    with open(f"{folder}/matrix.txt", "w") as f:
        f.write(HEADER + body)
    return read_matrix_file(spark, f"{folder}/matrix.txt", f"{folder}/unlabelled")


def test_cells_and_unlabelled_runs(spark, scratch):
    cells = _read(spark, scratch, 'P1\t#\t12.0\t#\t1.0E7\t0.0\n"P\t""2"""\t#\t\t#\t"3"\t4.5\n')
    assert cells.columns == ["prey", "run", "bait", "bait_sims", "length", "quantity"]
    assert sorted(map(tuple, cells.collect())) == [
        ('P\t"2"', "r1", "B ", "fam", None, 3.0), ('P\t"2"', "r2", "[INSERT BAIT]", "r2", None, 4.5),
        ("P1", "r1", "B ", "fam", 12.0, 1e7), ("P1", "r2", "[INSERT BAIT]", "r2", 12.0, 0.0),
    ]
    assert [r.run for r in spark.read.parquet(f"{scratch}/unlabelled").collect()] == ["r2"]


@pytest.mark.parametrize("line", ["P2\t#\t1\t#\t1", "P2\t#\t1\t#\t1\t2\t3", "P2\t#\t1\t#\t1\tx", "P2\t#\t1\t#\t\t2", ""])
def test_the_faulty_line_is_named(spark, scratch, line):
    with pytest.raises(ValueError, match="^line 5 "):
        _read(spark, scratch, f"P1\t#\t1\t#\t1\t2\n{line}\nP3\t#\t1\t#\tx\t2\n")


def test_a_short_header_line_is_named(spark, scratch):
    with open(f"{scratch}/matrix.txt", "w") as f:
        f.write(HEADER.replace("\t[INSERT BAIT]", ""))
    with pytest.raises(ValueError, match="^line 2 "):
        read_matrix_file(spark, f"{scratch}/matrix.txt", f"{scratch}/unlabelled")
