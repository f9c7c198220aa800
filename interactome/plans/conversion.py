"""Peptide report to the scorer's tab-separated protein-by-run matrix file.

Stages: clean missing tokens, optionally rename runs, split protein groups,
one grouping by (prey, run) for the means and lengths, a small run list for
the header, numbered body lines, one text file.  The aggregation pass also
counts malformed protein groups, so a clean report is scanned once; only
when some exist is it scanned again, to name them or to set them aside.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from interactome.functions import clean_run_name
from interactome.operators.design import assign_baits, header_lines
from interactome.operators.matrix import (
    cell_stats,
    matrix_body,
    matrix_runs,
    prey_lengths,
    prey_run_means,
    sorted_runs,
    wide_matrix,
    with_cells,
)
from interactome.operators.normalisation import quantile_normalise
from interactome.operators.reshape import observations, split_mismatches
from interactome.operators.shared_peptides import apportion_intensity
from interactome.sources.tsv import read_report_files
from interactome.sources.sinks import write_lines, write_table
from interactome.sources.tables import GROUPING_INPUT, clean_report
from interactome.sources.tables import materialize as materialize_table

# How many malformed rows an error message lists.
REPORTED_MISMATCHES = 20


class MismatchedGroupsError(ValueError):
    """Raised when protein-group accessions and weights split into different member counts."""


@dataclass
class MatrixParts:
    """The pieces of one conversion: grouped cells, means, lengths, malformed row count."""

    stats: DataFrame
    means: DataFrame
    lengths: DataFrame
    n_mismatched: int


def prepare_report(report: DataFrame, remove: str | None = None) -> DataFrame:
    """Missing tokens to null, then the optional literal run-name cleanup."""
    clean = clean_report(report)
    if remove is not None:
        clean = clean.withColumn("run", clean_run_name("run", remove))
    return clean


def check_groups(report: DataFrame) -> None:
    """Fail when any protein group is mismatched, with the number of malformed rows and some of them."""
    cols = [c for c in ("source_file", "run", "precursor_id", "accessions", "mol_weight") if c in report.columns]
    mismatches = split_mismatches(report).select(*cols, "n_accessions", "n_mol_weight")
    bad = mismatches.limit(REPORTED_MISMATCHES).collect()
    if bad:
        listed = "; ".join(
            ", ".join(f"{c}={r[c]!r}" for c in cols) + f" ({r.n_accessions} accessions, {r.n_mol_weight} weights)"
            for r in bad
        )
        raise MismatchedGroupsError(
            f"{mismatches.count()} rows have protein groups with mismatched member counts; {len(bad)} of them: {listed}"
        )


def matrix_parts(report: DataFrame, materialize: bool = True) -> MatrixParts:
    """Means and lengths from a cleaned report (mismatched rows give no observations).

    The same pass counts the malformed rows, so a clean report is scanned
    once.  With ``materialize`` the grouped cells, far smaller than the
    report, are written once as a table in the shared folder, so the run
    list, header and body read them instead of the report and a lost
    executor does not re-scan it.
    """
    flagged = cell_stats(observations(report, keep_mismatched=True))
    if materialize:
        flagged = materialize_table(flagged, "cells", GROUPING_INPUT)
    bad = flagged.filter(F.col("mismatched")).agg(F.sum("n_obs")).first()[0] or 0
    stats = flagged.filter(~F.col("mismatched")).drop("mismatched")
    return MatrixParts(stats, prey_run_means(stats), prey_lengths(stats), int(bad))


def matrix_lines(parts: MatrixParts, design: DataFrame | None = None) -> DataFrame:
    """All lines of the matrix file as (line_no, line): three header lines, then one per prey."""
    runs = sorted_runs(parts.means)
    labels = assign_baits(matrix_runs(parts.means), design)
    header = header_lines(labels).select(F.col("line_no").cast("long"), "line")
    body = matrix_body(parts.stats, runs, first_line=4)
    # Written once: the file and the returned lines both read this table.
    return materialize_table(header.unionByName(body), "lines")


def sound_parts(report: DataFrame) -> MatrixParts:
    """The parts of a cleaned report; fails if a protein group is mismatched."""
    parts = matrix_parts(report)
    if parts.n_mismatched:
        check_groups(report)
    return parts


def write_cells(parts: MatrixParts, cells: DataFrame, target: str) -> None:
    """Write the matrix file with ``cells`` (prey, run, quantity) in place of the mean quantities."""
    stats = with_cells(parts.stats, cells)
    write_lines(matrix_lines(MatrixParts(stats, prey_run_means(stats), parts.lengths, 0)), target)


def apportioned_matrix_file(report: DataFrame, target: str) -> DataFrame:
    """The conversion with each row's quantity divided among its preys; returns the cells.

    See :func:`interactome.operators.shared_peptides.apportion_intensity`.  Fails on malformed groups before anything is written.
    """
    clean = prepare_report(report)
    parts = sound_parts(clean)
    cells = materialize_table(apportion_intensity(clean), "apportioned", GROUPING_INPUT)
    write_cells(parts, cells, target)
    return cells


def normalised_matrix_file(report: DataFrame, target: str) -> DataFrame:
    """The conversion with all runs brought to one distribution; returns the normalised values.

    See :func:`interactome.operators.normalisation.quantile_normalise`.  Cells without a value above 0 are 0.0 in the file.
    """
    parts = sound_parts(prepare_report(report))
    values = materialize_table(quantile_normalise(parts.means), "normalised")
    cells = parts.means.select("prey", "run").join(values, ["prey", "run"], "left")
    write_cells(parts, cells.select("prey", "run", F.coalesce("normalised", F.lit(0.0)).alias("quantity")), target)
    return values


def build_matrix(report: DataFrame, remove: str | None = None) -> DataFrame:
    """Report to the wide matrix DataFrame (Prey, #, Length, BaitSims, runs...), sorted by prey.

    Fails like the file conversion on malformed protein groups, and refuses
    run names that would clash as column names.
    """
    clean = prepare_report(report, remove)
    parts = sound_parts(clean)
    return wide_matrix(parts.stats)


def report_to_matrix_file(
    report: DataFrame,
    target: str,
    design: DataFrame | None = None,
    remove: str | None = None,
    single_file: bool = True,
) -> DataFrame:
    """Convert a report to one matrix file at ``target``; fails on malformed groups.

    Nothing is written when a protein group is mismatched.  With ``design``
    the header carries each run's bait and bait_sims; with ``remove`` the
    literal is deleted from run names before grouping, which can merge runs.
    With ``single_file=False`` the file is written as ordered parts (see
    :func:`interactome.sources.sinks.write_lines`).  Returns the written lines.
    """
    clean = prepare_report(report, remove)
    parts = sound_parts(clean)
    lines = matrix_lines(parts, design)
    write_lines(lines, target, single_file=single_file)
    return lines


def quarantine_mismatched_groups(
    report: DataFrame,
    target: str,
    quarantine_target: str,
    design: DataFrame | None = None,
    remove: str | None = None,
    single_file: bool = True,
) -> DataFrame:
    """Convert despite malformed groups: those rows go to a quarantine table.

    The quarantine table holds every mismatched row with all its columns and
    both member counts; the matrix file is built from the remaining rows.
    """
    clean = prepare_report(report, remove)
    parts = matrix_parts(clean)
    bad = split_mismatches(clean).withColumnRenamed("n_mol_weight", "n_weights")
    # The quarantine scan runs only when the aggregation pass met malformed rows.
    write_table(bad if parts.n_mismatched else bad.limit(0), quarantine_target)
    lines = matrix_lines(parts, design)
    write_lines(lines, target, single_file=single_file)
    return lines


def tsv_report_to_matrix_file(
    spark: SparkSession,
    input_paths: str | list[str],
    target: str,
    design: DataFrame | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """The conversion from its real entry point: a folder of report exports to one matrix file."""
    return report_to_matrix_file(read_report_files(spark, input_paths, multi_line), target, design=design)
