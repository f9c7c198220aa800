"""The command-line entry point runs a job and writes its result."""

from __future__ import annotations

import os

import pytest

from interactome.__main__ import available_jobs, main


def test_every_job_is_listed():
    names = available_jobs()
    assert {"report_to_matrix_file", "exclusive_intersections", "bait_prey_components"} <= set(names)
    assert not any(n.startswith("_") for n in names)


def test_run_writes_parquet(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.001")
    out = os.path.join(scratch, "top")
    main(["top_sets", tables, "--output", out])
    rows = spark.read.parquet(out).orderBy("rank").collect()
    assert [r.rank for r in rows] == list(range(1, len(rows) + 1)) and 0 < len(rows) <= 5


def test_unknown_job_is_refused():
    with pytest.raises(SystemExit):
        main(["no_such_job", "/nowhere"])
