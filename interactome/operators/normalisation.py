"""Runs made comparable: one distribution of intensities for all, and values for cells where nothing was measured."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from interactome.sources.tables import materialize

# Absent values are drawn this many standard deviations below a run's mean, with this share of its spread.
DOWN_SHIFT, WIDTH = 1.8, 0.3


def quantile_normalise(means: DataFrame) -> DataFrame:
    """Each run's values above 0, replaced by the common distribution's at the same rank: prey, run, quantity, normalised.

    A run's sorted values, spread evenly from 0 to 1 and joined by lines, are its curve; the common curve is the mean of all runs'
    curves at as many points as the longest run has values.  Equal values share their mean rank, and the only value of a run
    takes the middle of the common curve.

    A run is one row here, with at most one value per protein; runs are averaged in parallel, a number per point.
    """
    cells = means.where("quantity > 0").groupBy("run").agg(F.sort_array(F.collect_list(F.struct("quantity", "prey"))).alias("cells"))
    runs = materialize(cells, "sorted-runs")
    points = max(2, runs.agg(F.max(F.size("cells"))).first()[0] or 0)
    grid = np.linspace(0, 1, points)

    def quantities(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        values = batch["cells"].flatten().field("quantity").to_numpy()
        return iter(np.split(values, np.cumsum(np.diff(batch["cells"].offsets.to_numpy()))[:-1]))

    def add_curves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(points)
        for batch in batches:
            for values in quantities(batch):
                total += np.interp(grid, np.linspace(0, 1, len(values)), values)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(points)), pa.array(total)], ["point", "total"])

    common = np.zeros(points)
    n_runs = max(1, runs.count())
    for point, total in runs.mapInArrow(add_curves, "point long, total double").groupBy("point").agg(F.sum("total")).collect():
        common[point] = total / n_runs

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run, row, values in zip(batch["run"], batch["cells"], quantities(batch)):
                rank = (np.searchsorted(values, values) + np.searchsorted(values, values, "right") - 1) / 2
                place = rank / (len(values) - 1) if len(values) > 1 else np.array([0.5])
                preys = row.values.field("prey")
                yield pa.RecordBatch.from_arrays([preys, pa.repeat(run, len(values)), pa.array(values), pa.array(np.interp(place, grid, common))], ["prey", "run", "quantity", "normalised"])

    return runs.mapInArrow(replace, "prey string, run string, quantity double, normalised double")


def _uniform(*keys: Column | str) -> Column:
    """A number between 0 and 1, both excluded, that depends on the keys alone."""
    return (F.shiftrightunsigned(F.xxhash64(*keys), 12) + 0.5) / float(1 << 52)


def impute_absent(matrix: DataFrame, means: DataFrame, shift: float = DOWN_SHIFT, width: float = WIDTH) -> DataFrame:
    """The dense matrix on a log2 scale with low random values where nothing was measured: prey, run, measured, filled.

    ``measured`` is null unless the quantity is above 0.  Absent cells are drawn from a normal distribution ``shift`` standard
    deviations below the mean of the run's measured values, with ``width`` of their standard deviation; a run without any
    stays null.  A draw depends on prey and run only, so reruns, other partitions and further runs don't change it.
    """
    spread = F.coalesce(F.stddev_samp(F.log2("quantity")), F.lit(0.0))
    runs = means.where("quantity > 0").groupBy("run").agg(F.avg(F.log2("quantity")).alias("mean"), spread.alias("spread"))
    normal = F.sqrt(-2 * F.log(_uniform("run", "prey", F.lit("radius")))) * F.cos(2 * np.pi * _uniform("run", "prey", F.lit("angle")))
    measured = F.when(F.col("quantity") > 0, F.log2("quantity"))
    drawn = F.col("mean") + F.col("spread") * (width * normal - shift)
    return matrix.join(runs, "run", "left").select("prey", "run", measured.alias("measured"), F.coalesce(measured, drawn).alias("filled"))


def saturation_curve(means: DataFrame) -> DataFrame:
    """Mean number of distinct preys in the first n runs, over all orders of the runs: n_runs, mean_preys.

    A prey found in k of N runs is missed by n of them in C(N - k, n) of C(N, n) cases, so a count of preys per k gives the exact
    mean and no order needs to be drawn.
    """
    n_runs = means.select(F.count_distinct("run")).first()[0]
    found = means.where("quantity > 0").groupBy("prey").agg(F.count("*").alias("k")).groupBy("k").agg(F.count("*").alias("n"))

    def curves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_runs)
        taken = np.arange(n_runs)
        for batch in batches:
            for k, n in zip(batch["k"].to_pylist(), batch["n"].to_pylist()):
                total += n * (1 - np.cumprod(np.maximum(n_runs - k - taken, 0) / (n_runs - taken)))
        yield pa.RecordBatch.from_arrays([pa.array(taken + 1), pa.array(total)], ["n_runs", "preys"])

    return found.mapInArrow(curves, "n_runs long, preys double").groupBy("n_runs").agg(F.sum("preys").alias("mean_preys"))
