"""Jobs on shared peptides, control runs and normalisation against plain Python that follows the definitions."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict
from itertools import combinations, permutations

import numpy as np
import pytest

from interactome import jobs
from interactome.operators.normalisation import impute_absent, quantile_normalise, saturation_curve
from interactome.operators.shared_peptides import apportion_intensity, infer_proteins
from interactome.operators.significance import control_fdr, random_draws
from interactome.plans.conversion import MismatchedGroupsError, apportioned_matrix_file
from interactome.sources.tables import clean_report, load_table

REPORT = "source_file string, run string, accessions string, mol_weight string, quantity string, precursor string"
MEANS = "prey string, run string, quantity double"
LABELS = "run string, bait string, condition string"


def report(spark, rows):
    """Report rows from (run, accessions, quantity, precursor), with a weight for every member."""
    weights = [";".join("1100" for _ in (a or "").split(";")) for _, a, *_ in rows]
    return spark.createDataFrame([("f", run, a, w, q, p) for (run, a, q, p), w in zip(rows, weights)], REPORT)


def named(accessions: str | None) -> list[str]:
    return sorted({a.strip() for a in (accessions or "").split(";")} - {""})


def plain_apportioning(rows) -> dict:
    """(own, total, rows) by prey and run, row by row."""
    out = {}
    for run in {r[0] for r in rows} - {None}:
        mine = [(named(a), max(0.0, q)) for r, a, q in rows if r == run and named(a)]
        parts = [[q / len(preys)] * len(preys) for preys, q in mine]
        for _ in range(20):
            totals = Counter()
            for (preys, _), part in zip(mine, parts):
                totals.update(dict(zip(preys, part)))
            parts = [[q * totals[p] / sum(totals[x] for x in preys) if q else 0.0 for p in preys] for preys, q in mine]
        for (preys, q), part in zip(mine, parts):
            for prey, share in zip(preys, part):
                own, total, n = out.get((prey, run), (0.0, 0.0, 0))
                out[prey, run] = (own + q * (len(preys) == 1), total + share, n + 1)
    return out


def test_apportioned_intensity(spark):
    rows = [
        ("a", "P1", "100", "x"), ("a", "P1;P2", "60", "x"), ("a", " P2 ; P1;P1", "30", "x"), ("a", "P2;P3", "10", "x"), ("a", "P4;P5;", "9", "x"),
        ("a", "P6;P7", "Filtered", "x"), ("a", "P8", "-5", "x"), ("a", None, "7", "x"), ("a", ";", "7", "x"), ("b", "P1;P2", "8", "x"), ("b", "P1;P2", "8", "x"), (None, "P1", "5", "x"),
    ]
    got = {(r.prey, r.run): r for r in apportion_intensity(report(spark, rows)).collect()}
    numbers = [(r, a, float(q) if q != "Filtered" else 0.0) for r, a, q, _ in rows]
    want = plain_apportioning(numbers)
    assert set(got) == set(want)
    for key, (own, total, n) in want.items():
        assert (got[key].own, got[key].total, got[key].n_rows) == (pytest.approx(own), pytest.approx(total), n)
        assert got[key].quantity == pytest.approx(total / n)
    assert sum(r.total for r in got.values() if r.run == "a") == pytest.approx(209)
    # P3 loses its 10 to P2, whose 10 then stand against P1's 100 for the other 90.
    assert got["P1", "a"].total == pytest.approx(200 * 100 / 110, rel=1e-5) and got["P4", "a"].total == pytest.approx(4.5)


def test_apportioned_file_holds_the_cells(spark, data_root, scratch):
    table = load_table(spark, os.path.join(data_root, "sf0.001"), "corrected_report")
    cells = {(r.prey, r.run): r.quantity for r in apportioned_matrix_file(table, f"{scratch}/matrix").collect()}
    lines = [r.value.split("\t") for r in spark.read.text(f"{scratch}/matrix").collect()]
    runs = next(line for line in lines if line[3] == "Exps")[4:]
    body = [line for line in lines if line[0] not in ("#", "Prey")]
    assert {line[0] for line in body} == {prey for prey, _ in cells}
    for prey, _, _, _, *values in body:
        assert [float(v) for v in values] == [cells.get((prey, run), 0.0) for run in runs]
    assert any(line[2] for line in body)
    with pytest.raises(MismatchedGroupsError):
        apportioned_matrix_file(table.withColumn("mol_weight", table.mol_weight.substr(1, 3)), f"{scratch}/none")
    assert not os.path.exists(f"{scratch}/none")


def plain_cover(pairs: set[tuple[str, str]]) -> list[tuple[str, int, int]]:
    of = defaultdict(set)
    for precursor, prey in pairs:
        of[prey].add(precursor)
    covered, chosen = set(), []
    while True:
        prey = min(of, key=lambda p: (-len(of[p] - covered), p.encode()), default=None)
        if prey is None or not of[prey] - covered:
            return chosen
        chosen.append((prey, len(of[prey]), len(of[prey] - covered)))
        covered |= of[prey]


@pytest.mark.parametrize("seed", range(3))
def test_inferred_proteins(spark, seed):
    draw = np.random.default_rng(seed)
    rows = [("r", ";".join(f"P{p}" for p in draw.integers(0, 25, draw.integers(1, 5))), "1", f"x{draw.integers(0, 70)}") for _ in range(120)]
    rows += [("r", "Z1;Z2", "1", "tie"), (None, "Z2 ;Z1", "1", "tie"), ("r", ";", "1", "none"), ("r", None, "1", "none")]
    got = [tuple(r) for r in infer_proteins(report(spark, rows)).collect()]
    assert sorted(got) == sorted(plain_cover({(x, p) for _, a, _, x in rows for p in named(a)}))


def test_inferred_proteins_of_an_empty_report(spark):
    assert infer_proteins(report(spark, [("r", None, "1", "x")])).count() == 0


def test_inferred_proteins_on_the_tables(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    raw = load_table(spark, tables, "peptide_report")
    rows = clean_report(raw.withColumn("stored", raw.precursor_id)).collect()
    sound = [r for r in rows if len((r.accessions or "").split(";")) == len((r.mol_weight or "").split(";"))]
    want = plain_cover({(r.stored, p) for r in sound for p in named(r.accessions)})
    assert sorted(tuple(r) for r in jobs.protein_inference(spark, tables).collect()) == sorted(want)


def plain_fdr(levels: dict[str, dict[str, float]], baits: dict[str, list[str]], controls: list[str]) -> dict:
    """Every draw of every bait, counted one by one."""

    def difference(prey, chosen, rest):
        return sum(levels[prey].get(r, 0.0) for r in chosen) / len(chosen) - sum(levels[prey].get(r, 0.0) for r in rest) / len(rest)

    real = {(b, p): d for b, own in baits.items() for p in levels if (d := difference(p, own, controls)) > 1e-9}
    drawn = []
    for own in baits.values():
        ways = list(combinations(own + controls, len(own)))
        drawn += [(difference(p, way, [r for r in own + controls if r not in way]), 1 / len(ways)) for way in ways for p in levels]
    ratio = {c: sum(w for d, w in drawn if d >= c - 1e-9) / sum(d >= c - 1e-9 for d in real.values()) for c in real.values()}
    return {key: (d, min(1, *(r for c, r in ratio.items() if c <= d + 1e-9), 1)) for key, d in real.items()}


def test_false_discovery_rates(spark):
    draw = np.random.default_rng(5)
    labels = [("a1", "A ", "bait"), ("a2", "A", "bait"), ("a3", "A", "bait"), ("b1", "B", "bait"), ("b2", "B", None), ("x", "[INSERT BAIT]", None)]
    labels += [(f"c{i}", f"CTRL{i % 2}", "control") for i in range(4)]
    means = [(f"P{p}", run, float(np.round(2 ** draw.normal(8 + 7 * (p < 12 and run[0] == "ab"[p % 2]), 2), 1))) for p in range(60) for run, *_ in labels if draw.random() < 0.6]
    means += [("even", run, 50.0) for run, *_ in labels] + [("below", "a1", -3.0), ("zero", "a1", 0.0)]
    levels = defaultdict(dict)
    for prey, run, quantity in means:
        levels[prey][run] = math.log2(1 + max(0.0, quantity))
    want = plain_fdr(levels, {"A": ["a1", "a2", "a3"], "B": ["b1", "b2"]}, ["c0", "c1", "c2", "c3"])
    got = {(r.bait, r.prey): (r.difference, r.fdr) for r in control_fdr(spark.createDataFrame(means, MEANS), spark.createDataFrame(labels, LABELS)).collect()}
    assert set(got) == set(want) and ("A", "even") not in got
    for key in want:
        assert got[key] == pytest.approx(want[key])
    assert min(f for _, f in got.values()) < 0.15 < max(f for _, f in got.values())


def test_no_rates_without_controls(spark):
    means, labels = spark.createDataFrame([("P", "a", 1.0)], MEANS), spark.createDataFrame([("a", "A", "bait")], LABELS)
    assert control_fdr(means, labels).count() == 0


def test_random_draws_are_even_and_repeat():
    draws = random_draws("bait", 40, 3, 4096)
    assert draws.shape == (3, 4096) and (np.sort(draws, axis=0)[1:] != np.sort(draws, axis=0)[:-1]).all()
    assert (np.abs(np.bincount(draws.ravel(), minlength=40) - 4096 * 3 / 40) < 90).all()
    assert (random_draws("bait", 40, 3, 4096) == draws).all() and random_draws("b", 5, 2, 4096).shape == (2, 10)


def test_quantile_normalisation(spark):
    runs = {"long": [1.0, 2.0, 2.0, 5.0, 9.0], "short": [10.0, 30.0], "one": [7.0], "other": [4.0, 8.0, 1.5, 3.0, 20.0]}
    means = [(f"P{i}", run, v) for run, values in runs.items() for i, v in enumerate(values)] + [("P9", "long", 0.0), ("P9", "none", 0.0)]
    got = {(r.run, r.prey): r.normalised for r in quantile_normalise(spark.createDataFrame(means, MEANS)).collect()}
    # Curves at 0, 1/4, ... 1: 1 2 2 5 9; 10 15 20 25 30; 7 7 7 7 7; 1.5 3 4 8 20.
    common = [19.5 / 4, 27 / 4, 33 / 4, 45 / 4, 66 / 4]
    assert len(got) == 13
    assert [got["other", f"P{i}"] for i in (2, 3, 0, 1, 4)] == pytest.approx(common)
    assert [got["long", f"P{i}"] for i in range(5)] == pytest.approx([common[0], (common[1] + common[2]) / 2, (common[1] + common[2]) / 2, common[3], common[4]])
    assert [got["short", "P0"], got["short", "P1"], got["one", "P0"]] == pytest.approx([common[0], common[4], common[2]])


def test_imputed_cells(spark):
    draw = np.random.default_rng(1)
    means = [(f"P{i}", run, float(2 ** draw.normal(20, 2))) for run in ("a", "b") for i in range(500)] + [("P0", "none", 0.0), ("P1", "one", 8.0)]
    cells = spark.createDataFrame(means, MEANS)
    dense = spark.range(4000).selectExpr("concat('P', id) prey").crossJoin(cells.select("run").distinct()).join(cells, ["prey", "run"], "left").fillna(0.0)
    got = {(r.run, r.prey): r for r in impute_absent(dense, cells).collect()}
    values = {}
    for run in "ab":
        measured = np.log2([q for _, r, q in means if r == run])
        drawn = np.array([got[run, f"P{i}"].filled for i in range(500, 4000)])
        spread = measured.std(ddof=1)
        assert abs(drawn.mean() - measured.mean() + 1.8 * spread) < 0.05 * spread and abs(drawn.std() - 0.3 * spread) < 0.05 * spread
        values[run] = drawn
    assert abs(np.corrcoef(values["a"], values["b"])[0, 1]) < 0.06
    assert got["a", "P3"].filled == got["a", "P3"].measured and got["none", "P0"].filled is None and got["one", "P0"].filled == 3.0
    fewer = impute_absent(dense.where("run = 'a'").repartition(5), cells.where("run = 'a'")).collect()
    assert all(r.filled == pytest.approx(got["a", r.prey].filled, abs=1e-9) for r in fewer)


def test_saturation_curve(spark):
    found = {"a": "PQR", "b": "PQ", "c": "S", "d": ""}
    means = [(p, run, 1.0) for run, preys in found.items() for p in preys] + [("P", "d", 0.0)]
    got = [tuple(r) for r in saturation_curve(spark.createDataFrame(means, MEANS)).orderBy("n_runs").collect()]
    orders = list(permutations(found))
    want = [(n, pytest.approx(sum(len(set("".join(found[r] for r in order[:n]))) for order in orders) / len(orders))) for n in range(1, 5)]
    assert got == want
