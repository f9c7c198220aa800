"""Dense complexes, combinations of baits and completed baits against plain Python and hand-worked rows."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from interactome.operators.complexes import dense_prey_complexes, shared_prey_combinations
from interactome.streaming.completed_baits import start_completed_baits

SETS = "bait string, prey string"


def random_sets(seed: int, n_baits: int, n_preys: int) -> dict[str, set[str]]:
    """Baits by prey; most preys copy the baits of an earlier one, with a change now and then."""
    draw = np.random.default_rng(seed)
    found: dict[str, set[str]] = {}
    for i in range(n_preys):
        if i and draw.random() < 0.7:
            baits = set(found[f"P{draw.integers(i)}"]) ^ ({f"B{draw.integers(n_baits)}"} if draw.random() < 0.5 else set())
        else:
            baits = {f"B{b}" for b in draw.integers(0, n_baits, draw.integers(1, 7))}
        found[f"P{i}"] = baits
    return found


def table(spark, found: dict[str, set[str]]):
    return spark.createDataFrame([(b, p) for p, baits in found.items() for b in baits], SETS)


def plain_complexes(found: dict[str, set[str]], least: int) -> set[tuple]:
    near = defaultdict(set)
    for a, b in combinations(found, 2):
        shared = len(found[a] & found[b])
        if shared >= 2 and 2 * shared >= len(found[a] | found[b]):
            near[a].add(b)
            near[b].add(a)
    left = set(found)
    while weak := {p for p in left if len(near[p] & left) < least}:
        left -= weak
    out = set()
    for prey in left:
        group, waiting = {prey}, [prey]
        while waiting:
            more = near[waiting.pop()] & left - group
            group |= more
            waiting += more
        out.add((prey, min(group), len(group), len(near[prey] & left)))
    return out


@pytest.mark.parametrize("seed", range(4))
def test_dense_complexes(spark, seed):
    found = random_sets(seed, 9, 60)
    got = [tuple(r) for r in dense_prey_complexes(table(spark, found)).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_complexes(found, 3) != set()


def test_a_complex_that_peels_away(spark):
    # Each prey shares two of three baits with the next one only, so all go, one after another.
    chain = {f"P{i}": {f"B{i}", f"B{i + 1}", f"B{i + 2}"} for i in range(8)}
    assert dense_prey_complexes(table(spark, chain)).count() == dense_prey_complexes(table(spark, {})).count() == 0


def plain_combinations(found: dict[str, set[str]], least: int) -> list[tuple]:
    baits = sorted({b for s in found.values() for b in s})
    size = {c: sum(set(c) <= s for s in found.values()) for n in range(2, len(baits) + 1) for c in combinations(baits, n)}
    return sorted(("&".join(c), len(c), n) for c, n in size.items() if n >= least and all(size[tuple(sorted({*c, b}))] < n for b in baits if b not in c))


@pytest.mark.parametrize("seed", range(4))
def test_shared_combinations(spark, seed):
    found = random_sets(seed, 10, 50)
    if seed == 3:
        found = {prey: baits | {"B0"} for prey, baits in found.items()}
    assert sorted(tuple(r) for r in shared_prey_combinations(table(spark, found), 3).collect()) == plain_combinations(found, 3)


def test_combinations_with_joined_names_stay_apart(spark):
    found = {f"P{i}": {"A&B", "C"} if i < 3 else {"A", "B&C"} for i in range(7)}
    assert sorted(tuple(r) for r in shared_prey_combinations(table(spark, found)).collect()) == [("A&B&C", 2, 3), ("A&B&C", 2, 4)]


def test_completed_baits_are_announced_once(spark, scratch):
    day = dt.datetime(2026, 3, 1, tzinfo=dt.UTC)
    design = [(i, run, bait, day + dt.timedelta(days=i)) for i, (run, bait) in enumerate([("a1", "A"), ("a2", "B"), ("a2", " A "), ("b1", "B"), ("b2", "B"), ("c1", "C"), ("c2", "C"), ("d1", None)])]
    design = spark.createDataFrame(design, "sample_id long, run string, bait string, registered_at timestamp")
    os.mkdir(f"{scratch}/landing")

    def land(name: str, hour: int, runs: list[str]) -> list[tuple]:
        path = f"{scratch}/landing/{name}"
        header = "R.FileName\tPG.ProteinAccessions\tPG.MolecularWeight\tPEP.MS1Quantity\tPG.AvLog2Quantity\tPG.Genes\tEG.PrecursorId\n"
        with open(path, "w", encoding="utf-8") as out:
            out.write(header + "".join(f"{run}\tP1\t1100\t5\t\t\t_P_.2\n" * 3 for run in runs))
        stamp = (day + dt.timedelta(hours=hour)).timestamp()
        os.utime(path, (stamp, stamp))
        # Each landing is a new run of the job, as after a restart.
        start_completed_baits(spark, f"{scratch}/landing", design, f"{scratch}/baits", f"{scratch}/checkpoint").awaitTermination()
        return sorted((r.bait, r.n_runs, r.at) for r in spark.read.parquet(f"{scratch}/baits").selectExpr("bait", "n_runs", "(unix_seconds(completed_at) - %d) div 3600 at" % day.timestamp()).collect())

    assert land("1.tsv", 1, ["a1", "b1", "c1", "d1", "NA", "a1 "]) == []
    assert land("2.tsv", 2, ["a2", "b1"]) == [("A", 2, 2)]
    assert land("3.tsv", 3, ["b2", "a1", "a2"]) == [("A", 2, 2), ("B", 2, 3)]
    assert land("4.tsv", 4, ["b2", "a1"]) == [("A", 2, 2), ("B", 2, 3)]
