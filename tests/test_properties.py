"""Laws of the overlap analysis on random prey sets."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from interactome.operators import overlap

PAIRS = st.lists(
    st.tuples(st.sampled_from(["A", "B", "C", "D&E", "e"]), st.sampled_from([f"p{i}" for i in range(12)]), st.floats(0, 1)),
    min_size=0,
    max_size=40,
)


@settings(max_examples=15, deadline=None)
@given(PAIRS)
def test_intersection_laws(spark, rows):
    scores = spark.createDataFrame(rows, "bait string, prey string, score double") if rows else spark.createDataFrame([], "bait string, prey string, score double")
    sets = overlap.prey_sets(overlap.filter_hits(scores))
    inter = overlap.exclusive_intersections(sets).collect()
    sizes = {r.bait: r.size for r in overlap.set_sizes(sets).collect()}
    union = {r.prey for r in sets.collect()}
    assert sum(r.size for r in inter) == len(union)
    members = {r.prey: set() for r in sets.collect()}
    for r in sets.collect():
        members[r.prey].add(r.bait)
    for bait, size in sizes.items():
        held = sum(1 for baits in members.values() if bait in baits)
        assert held == size
    higher = {r.bait: r.size for r in overlap.set_sizes(overlap.prey_sets(overlap.filter_hits(scores, threshold=0.9))).collect()}
    assert all(higher.get(b, 0) <= s for b, s in sizes.items())


def test_results_do_not_depend_on_partitioning_under_skew(spark):
    from interactome.operators.matrix import cell_stats, prey_lengths, prey_run_means
    from interactome.operators.reshape import observations

    # Invented report: one prey holds a third of all rows, spread over a few runs.
    rows = []
    for i in range(600):
        prey = "HOT" if i % 3 == 0 else f"P{i % 37};P{i % 11}"
        weight = "11000" if i % 3 == 0 else f"{1000 + i};{2000 + i}"
        rows.append(("f", f"run{i % 5}", prey, weight, str(i % 17) if i % 7 else "Filtered"))
    schema = "source_file string, run string, accessions string, mol_weight string, quantity string"
    base = spark.createDataFrame(rows, schema)

    def result(df):
        stats = cell_stats(observations(df))
        means = sorted((r.prey, r.run, round(r.quantity, 9), r.n_obs) for r in prey_run_means(stats).collect())
        lengths = sorted((r.prey, r.length) for r in prey_lengths(stats).collect())
        return means, lengths

    one = result(base.coalesce(1))
    many = result(base.repartition(13))
    from pyspark.sql import functions as F

    shuffled = result(base.orderBy(F.concat("quantity", "run").desc()).repartition(5))
    assert one == many == shuffled
    assert [m for m in one[0] if m[0] == "HOT"] and sum(m[3] for m in one[0] if m[0] == "HOT") == 200
