"""How many of a screen's interactions would chance alone produce?

Each bait's runs are exchanged with control runs, and the interactions that such random draws give are counted against
the real ones: the false-discovery rate of every cut-off.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from interactome.functions import PLACEHOLDER_BAIT, strip_space
from interactome.sources.tables import materialize

# Differences this close are equal.
EQUAL = 1e-9
# All draws of a bait are taken if there are no more than this; else that many at random.  With more baits fewer each
# suffice, since their errors average out.
MOST_DRAWS, LEAST_DRAWS, ALL_DRAWS = 4096, 64, 1 << 18
# The largest differences are cut-offs of their own; below them cut-offs lie this close.
EXACT_CUTOFFS, STEP = 1 << 15, 1 / 1024


@lru_cache(maxsize=64)
def _all_draws(n: int, size: int) -> np.ndarray:
    return np.array(list(combinations(range(n), size)), np.int64).T


def random_draws(bait: str, n: int, size: int, limit: int) -> np.ndarray:
    """Ways to draw ``size`` of ``n`` runs, one per column: all of them, or ``limit`` at random, the same in every call."""
    if comb(n, size) <= limit:
        return _all_draws(n, size)
    random = np.random.default_rng(zlib.crc32(bait.encode()))
    drawn = np.empty((size, limit), np.int64)
    for i in range(size):
        # A number drawn before stands for the highest one that may be drawn from now on.
        top = n - size + i
        pick = random.integers(0, top + 1, limit)
        drawn[i] = np.where((drawn[:i] == pick).any(axis=0), top, pick)
    return drawn


def _dense(batch: pa.RecordBatch, n_runs: int) -> np.ndarray:
    """Levels as one row per prey and one column per run."""
    cells = batch["cells"].flatten()
    levels = np.zeros((len(batch), n_runs))
    prey = np.repeat(np.arange(len(batch)), np.diff(batch["cells"].offsets.to_numpy()))
    levels[prey, cells.field("place").to_numpy()] = cells.field("level").to_numpy()
    return levels


def _differences(levels: np.ndarray, own: np.ndarray, controls: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """Mean over the drawn runs minus mean over the rest, one row per prey and one column per draw."""
    pooled = levels[:, np.concatenate([own, controls])]
    drawn = sum(pooled[:, runs] for runs in draws)
    return drawn * (1 / len(own) + 1 / len(controls)) - pooled.sum(axis=1, keepdims=True) / len(controls)


def control_fdr(means: DataFrame, labels: DataFrame) -> DataFrame:
    """Pairs with a higher level in the bait's runs than in the control runs: bait, prey, difference, fdr.

    A level is log2(1 + quantity), with absent cells and negative quantities as 0; ``difference`` is that of the mean levels.
    For a cut-off, the expected number of pairs that reach it when each bait's runs are drawn from its own and the control runs
    is divided by the number of pairs that do.  ``fdr`` is the least such ratio of all cut-offs up to the pair's difference, at
    most 1, so it never falls as differences fall.  Runs without a bait take no part; without control runs there are no rows.

    Each task handles some preys over all runs.  What comes to the driver and goes out again is bounded: the runs' labels and a
    number per cut-off, of which there are at most about 65,000.
    """
    runs = labels.where(F.col("bait") != PLACEHOLDER_BAIT).select("run", strip_space("bait").alias("bait"), F.coalesce(F.col("condition") == "control", F.lit(False)).alias("control"))
    listed = [tuple(r) for r in runs.orderBy("run").collect()]
    n_runs = len(listed)
    controls = np.array([i for i, (_, _, control) in enumerate(listed) if control], np.int64)
    baits: dict[str, list[int]] = {}
    for i, (_, bait, control) in enumerate(listed):
        if not control:
            baits.setdefault(bait, []).append(i)
    own = {bait: np.array(places) for bait, places in baits.items()} if len(controls) else {}
    limit = min(MOST_DRAWS, max(LEAST_DRAWS, ALL_DRAWS // max(1, len(own))))

    spark = means.sparkSession
    places = spark.createDataFrame([(run, i) for i, (run, _, _) in enumerate(listed)], "run string, place int")
    level = F.log2(1 + F.greatest(F.col("quantity"), F.lit(0.0)))
    cells = means.join(places, "run").where("quantity > 0").groupBy("prey").agg(F.collect_list(F.struct("place", level.alias("level"))).alias("cells"))
    preys = materialize(cells, "levels")

    def observed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            levels = _dense(batch, n_runs)
            for bait, mine in own.items():
                difference = _differences(levels, mine, controls, np.arange(len(mine))[:, None])[:, 0]
                rows = np.flatnonzero(difference > EQUAL)
                yield pa.RecordBatch.from_arrays([pa.array([bait] * len(rows), pa.string()), batch["prey"].take(pa.array(rows)), pa.array(difference[rows])], ["bait", "prey", "difference"])

    pairs = materialize(preys.mapInArrow(observed, "bait string, prey string, difference double"), "differences")
    largest = np.array([r[0] for r in pairs.select("difference").orderBy(F.desc("difference")).limit(EXACT_CUTOFFS).collect()])
    cutoffs = np.unique(largest)
    if len(largest) == EXACT_CUTOFFS:
        cutoffs = np.concatenate([[2 * EQUAL], np.arange(STEP, cutoffs[0], STEP), cutoffs])
    # A value reaches a cut-off if it is not below it by more than rounding.
    reached = cutoffs - EQUAL

    def drawn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[int, np.ndarray] = {}
        for batch in batches:
            for at in range(0, len(batch), 256):
                levels = _dense(batch.slice(at, 256), n_runs)
                for bait, mine in own.items():
                    found = levels[(levels[:, mine] > 0).any(axis=1) | (levels[:, controls] > 0).any(axis=1)]
                    draws = random_draws(bait, len(mine) + len(controls), len(mine), limit)
                    values = _differences(found, mine, controls, draws).ravel()
                    values = np.sort(values[values > 0])
                    total = counts.setdefault(draws.shape[1], np.zeros(len(reached), np.int64))
                    total += len(values) - np.searchsorted(values, reached)
        for n_draws, total in counts.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(total), n_draws)), pa.array(np.arange(len(total))), pa.array(total)], ["draws", "cutoff", "n"])

    expected = np.zeros(len(cutoffs))
    by_draws = preys.mapInArrow(drawn, "draws long, cutoff long, n long").groupBy("draws", "cutoff").agg(F.sum("n").alias("n"))
    for n_draws, cutoff, n in sorted(tuple(r) for r in by_draws.collect()):
        expected[cutoff] += n / n_draws

    @F.pandas_udf("int")
    def highest_reached(difference: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(reached, difference, "right") - 1)

    placed = pairs.withColumn("cutoff", highest_reached("difference"))
    real = np.zeros(len(cutoffs))
    for cutoff, n in placed.groupBy("cutoff").count().collect():
        real[max(cutoff, 0)] += n
    real = np.cumsum(real[::-1])[::-1]
    rates = np.minimum.accumulate(np.minimum(1, expected / np.maximum(real, 1))) if len(cutoffs) else expected

    @F.pandas_udf("double")
    def rate(cutoff: pd.Series) -> pd.Series:
        return pd.Series(rates[np.maximum(cutoff, 0)])

    return placed.select("bait", "prey", "difference", rate("cutoff").alias("fdr"))
