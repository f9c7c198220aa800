"""Sketch-based queries stay within their stated error of the exact answers."""

from __future__ import annotations

import math
import os

import pytest

from interactome import jobs
from interactome.functions.text import sql_missing_to_null, sql_parse_number
from interactome.operators import overlap, reshape
from tests.compare import duckdb_rows

FOLDERS = ["sf0.001", "sf0.01", "odd"]


def _tables(data_root, folder):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    return path


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_preys_within_five_percent(spark, data_root, folder):
    tables = _tables(data_root, folder)
    exact = dict(duckdb_rows(tables, overlap.PREY_SETS_SQL.replace("SELECT bait, prey FROM sets", "SELECT bait, count(*) FROM sets GROUP BY bait")).itertuples(index=False))
    got = dict(jobs.approx_distinct_preys_per_bait(spark, tables).collect())
    assert set(got) == set(exact)
    for bait, n in exact.items():
        assert abs(got[bait] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_quartile_ranks_within_one_percent(spark, data_root, folder):
    tables = _tables(data_root, folder)
    values = duckdb_rows(
        tables,
        f"""SELECT run, v FROM (SELECT {sql_missing_to_null('run')} AS run,
            {sql_parse_number('quantity')} AS v FROM peptide_report)
            WHERE run IS NOT NULL AND v IS NOT NULL""",
    )
    by_run = {r: sorted(g.v) for r, g in values.groupby("run")}
    rows = jobs.approx_run_intensity_quantiles(spark, tables).collect()
    assert {r.run for r in rows} == set(by_run)
    for r in rows:
        vals = by_run[r.run]
        n = len(vals)
        assert r.n_values == n
        for q, got in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks, f"{got} is not one of the run's values"
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


@pytest.mark.parametrize("folder", FOLDERS)
def test_frequent_preys(spark, data_root, folder):
    tables = _tables(data_root, folder)
    counts = duckdb_rows(
        tables, f"SELECT prey, count(*) AS n FROM ({reshape.OBSERVATIONS_SQL}) WHERE prey IS NOT NULL GROUP BY prey"
    )
    total = counts.n.sum()
    share = {p: n / total for p, n in counts.itertuples(index=False)}
    got = dict(jobs.approx_frequent_preys(spark, tables).collect())
    for p, s in share.items():
        if s >= 0.01:
            assert p in got
        if s < 0.005:
            assert p not in got
    for p, s in got.items():
        assert abs(s - share[p]) <= 0.001


@pytest.mark.parametrize("folder", FOLDERS)
def test_similar_baits(spark, data_root, folder):
    tables = _tables(data_root, folder)
    exact = {
        (a, b): j
        for a, b, _, _, _, j in duckdb_rows(tables, overlap.BAIT_PAIR_SHARED_PREYS_SQL).itertuples(index=False)
    }
    got = {(r.bait_a, r.bait_b): r.jaccard for r in jobs.approx_bait_jaccard(spark, tables).collect()}
    for pair, j in exact.items():
        if j >= 0.5:
            assert pair in got
    for pair, j in got.items():
        assert pair[0] < pair[1]
        assert exact.get(pair, 0.0) >= 0.2
        assert abs(j - exact[pair]) <= 0.1
