"""Peptides that several proteins share: dividing their intensity, and the fewest proteins that explain them.

A report row names every protein its peptide may come from.  Both jobs first put rows that name the same proteins
together, so their cost follows the number of different protein groups, not that of rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from interactome.functions import fill_quantity, parse_number
from interactome.operators.reshape import named_groups, named_preys
from interactome.sources.tables import materialize

DIVISIONS = 20
APPORTIONED = "prey string, run string, own double, total double, n_rows long, quantity double"


def apportion_intensity(report: DataFrame, divisions: int = DIVISIONS) -> DataFrame:
    """Each prey's share of the intensity of its run's report rows: prey, run, own, total, n_rows, quantity.

    A row's quantity is first divided equally among its preys, then ``divisions`` times in proportion to what each
    of them got over the whole run: expectation-maximisation for the preys' true amounts.  A run's totals always add up
    to its rows' quantities.  ``own`` is the quantity of rows that name the prey alone, ``quantity`` the mean per row.
    Missing and negative quantities count as 0, a prey named twice in a row counts once, and rows without a run or
    without any prey are left out, as are rows with mismatched members.

    Runs don't influence each other, so one task handles one run.  It gets a row per distinct group of proteins, a
    number that the searched protein database bounds however many rows the run has.
    """
    amount = F.greatest(fill_quantity(parse_number("quantity")), F.lit(0.0))
    rows = named_groups(report.where("run IS NOT NULL"), ["run", "quantity"]).where(F.size("preys") > 0)
    groups = rows.groupBy("run", "preys").agg(F.sum(amount).alias("amount"), F.count("*").alias("n"))

    def divide(table: pa.Table) -> pa.Table:
        groups = table.combine_chunks()
        members = pa.chunked_array(groups["preys"]).combine_chunks()
        preys = members.flatten().dictionary_encode()
        prey, n_preys = preys.indices.to_numpy(), len(preys.dictionary)
        sizes = np.diff(members.offsets.to_numpy())
        group = np.repeat(np.arange(len(sizes)), sizes)
        amounts, n_rows = groups["amount"].to_numpy(), groups["n"].to_numpy()
        part = (amounts / sizes)[group]
        for _ in range(divisions):
            total = np.bincount(prey, part, n_preys)[prey]
            whole = np.bincount(group, total, len(sizes))[group]
            part = np.divide(amounts[group] * total, whole, out=np.zeros(len(prey)), where=whole > 0)
        total = np.bincount(prey, part, n_preys)
        own = np.bincount(prey, np.where(sizes == 1, amounts, 0.0)[group], n_preys)
        n = np.bincount(prey, n_rows[group], n_preys)
        run = pa.repeat(groups["run"][0], n_preys)
        return pa.table([preys.dictionary, run, own, total, n.astype(np.int64), total / n], ["prey", "run", "own", "total", "n_rows", "quantity"])

    return groups.groupBy("run").applyInArrow(divide, APPORTIONED)


def infer_proteins(report: DataFrame) -> DataFrame:
    """A short list of preys that explains every precursor: prey, n_precursors, n_new.

    Greedy set cover: the prey with the most precursors that no chosen prey has yet comes next, ties going to the smaller
    name.  ``report`` needs ``precursor`` beside its usual columns; a precursor belongs to every prey that any of its rows
    names.

    A prey that no other prey beats on any of its uncovered precursors will be chosen before all of those others, whatever
    happens elsewhere.  So each round chooses all such preys at once, which gives the same list as choosing one by one.
    Precursors with the same preys are counted together first; a round costs three small shuffles, and there are as
    many rounds as the longest chain of preys that wait for one another.
    """
    pairs = named_preys(report, ["precursor"]).select("precursor", "prey").distinct()
    groups = pairs.groupBy("precursor").agg(F.array_sort(F.collect_list("prey")).alias("preys"))
    groups = materialize(groups.groupBy("preys").agg(F.count("*").alias("n")).withColumn("group", F.monotonically_increasing_id()), "groups")
    left = groups.select("group", "n", F.explode("preys").alias("prey"))
    sizes = left.groupBy("prey").agg(F.sum("n").alias("n_precursors"))
    chosen = []
    while True:
        gains = left.groupBy("prey").agg(F.sum("n").alias("gain"))
        rivals = left.join(gains, "prey")
        best = rivals.groupBy("group").agg(F.min(F.struct(-F.col("gain"), "prey")).alias("best"), F.first("n").alias("n"))
        won = best.groupBy("best").agg(F.sum("n").alias("won")).where("won = -best.col1")
        picked = materialize(won.select("best.prey", F.col("won").alias("n_new")), "picked")
        if picked.isEmpty():
            break
        chosen.append(picked)
        covered = left.join(picked, "prey", "left_semi").select("group").distinct()
        left = materialize(left.join(covered, "group", "left_anti"), "uncovered")
    new = chosen[0] if chosen else picked
    for picked in chosen[1:]:
        new = new.unionByName(picked)
    return new.join(sizes, "prey").select("prey", "n_precursors", "n_new")
