"""Ready-to-run jobs over a folder of stored tables.

Each function takes a SparkSession and the folder holding the Parquet tables
(``peptide_report``, ``run_design``, ``interaction_scores``, ``bait_panels``)
and returns a DataFrame.  Jobs that write files put them in a new folder below
``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from interactome.functions import parse_number
from interactome.operators import complexes
from interactome.operators import design as design_ops
from interactome.operators import graph as graph_ops
from interactome.operators import matrix as matrix_ops
from interactome.operators import normalisation as normal_ops
from interactome.operators import overlap as overlap_ops
from interactome.operators import profiles as profile_ops
from interactome.operators import quality as quality_ops
from interactome.operators import scoring as scoring_ops
from interactome.operators import sketches as sketch_ops
from interactome.operators.reshape import named_preys, observations, split_mismatches as _split_mismatches
from interactome.operators.reshape import split_protein_groups as _split_protein_groups
from interactome.operators.shared_peptides import infer_proteins
from interactome.operators.significance import control_fdr
from interactome.plans import conversion
from interactome.plans import overlap_analysis
from interactome.sources.tables import GROUPING_INPUT, clean_report, load_table, scratch_path, spread
from interactome.sources.tables import materialize as materialize_table

# Literal removed from run names by the dialog-driven conversion in the examples.
EXAMPLE_RUN_PREFIX = "p4100_op1_"
# Pattern that finds the bait inside a run name such as ``..._300000_QBAB0-HA_r1.raw``.
EXAMPLE_BAIT_RULE = r"_\d+_([^_]+)_r\d+(\.raw)?$"


def _report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_report(spread(load_table(spark, tables_dir, "peptide_report")))


def _raw_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(load_table(spark, tables_dir, "peptide_report"))


def _scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "interaction_scores")


def _design(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "run_design")


def _stats(spark: SparkSession, tables_dir: str, materialize: bool = False) -> DataFrame:
    """Grouped (prey, run) cells of the report.

    Jobs that read the cells in several branches materialize them once (a
    table in the shared folder): the branches prune different columns,
    so Spark could not share one scan between them otherwise.
    """
    stats = matrix_ops.cell_stats(observations(_report(spark, tables_dir)))
    if materialize:
        stats = materialize_table(stats, "cells", GROUPING_INPUT)
    return stats


def _means(spark: SparkSession, tables_dir: str) -> DataFrame:
    return matrix_ops.prey_run_means(_stats(spark, tables_dir))


def _sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return overlap_ops.prey_sets(overlap_ops.filter_hits(_scores(spark, tables_dir)))


def _score_baits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return overlap_ops.clean_scores(_scores(spark, tables_dir)).select("bait").distinct()


def _run_labels(spark: SparkSession, tables_dir: str, means: DataFrame | None = None) -> DataFrame:
    means = _means(spark, tables_dir) if means is None else means
    return design_ops.assign_baits(matrix_ops.matrix_runs(means), _design(spark, tables_dir))


# Report cleaning and splitting -------------------------------------------------


def report_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean long observations, one per report row and protein-group member."""
    obs = observations(_report(spark, tables_dir))
    return obs.select("source_file", "run", "prey", "position", "weight", "quantity", "length")


def split_protein_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report expanded to one row per protein-group member."""
    return _split_protein_groups(_report(spark, tables_dir)).select(
        "source_file", "landed_at", "run", "accession", "mol_weight", "position", "n_members",
        "quantity", "av_log2_quantity", "genes", "precursor_id",
    )


def split_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report rows whose accession and weight lists differ in length."""
    bad = _split_mismatches(_report(spark, tables_dir))
    return bad.select(
        "source_file", "run", "accessions", "mol_weight", "quantity", "precursor_id",
        "n_accessions", F.col("n_mol_weight").alias("n_weights"),
    )


# The matrix ------------------------------------------------------------------


def prey_run_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean quantity of each prey in each run (the observed matrix cells)."""
    return _means(spark, tables_dir)


def prey_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated sequence length of each prey."""
    return matrix_ops.prey_lengths(_stats(spark, tables_dir))


def prey_run_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense long matrix with absent cells as 0.0 and each prey's length."""
    stats = _stats(spark, tables_dir, materialize=True)
    means = matrix_ops.prey_run_means(stats)
    return matrix_ops.prey_run_matrix(means, matrix_ops.prey_lengths(stats), matrix_ops.sorted_runs(means))


def prey_intensity_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per prey, intensities aligned with the runs in binary order."""
    stats = _stats(spark, tables_dir, materialize=True)
    means = matrix_ops.prey_run_means(stats)
    runs = matrix_ops.sorted_runs(means)
    return matrix_ops.prey_intensity_vectors(means, matrix_ops.prey_lengths(stats), runs)


def prey_run_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations and quantified observations per (prey, run)."""
    return _stats(spark, tables_dir).filter(F.col("run").isNotNull()).select(
        "prey", "run", "n_obs", "n_quantified"
    )


def prey_detection_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many matrix runs detect each prey, and the share of all runs."""
    return quality_ops.detection_frequency(matrix_ops.prey_run_means(_stats(spark, tables_dir, materialize=True)))


# Runs, baits and the header -------------------------------------------------


def run_bait_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each matrix run's bait, bait_sims and condition from the latest registration."""
    return _run_labels(spark, tables_dir)


def matrix_header_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three header lines of the matrix file, labelled from the design."""
    return design_ops.header_lines(_run_labels(spark, tables_dir).drop("condition"))


def derive_run_baits(spark: SparkSession, tables_dir: str, rule: str = EXAMPLE_BAIT_RULE) -> DataFrame:
    """A design derived from run names with a pattern."""
    return design_ops.derive_baits(matrix_ops.matrix_runs(_means(spark, tables_dir)), rule)


def design_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs registered more than once with different labels."""
    return design_ops.design_conflicts(_design(spark, tables_dir))


def design_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report runs against design registrations."""
    return design_ops.design_coverage(_report(spark, tables_dir).select("run"), _design(spark, tables_dir))


def run_name_cleanup(spark: SparkSession, tables_dir: str, remove: str = EXAMPLE_RUN_PREFIX) -> DataFrame:
    """Raw run names, their cleaned names and which of them merge."""
    return quality_ops.run_name_cleanup(_report(spark, tables_dir), remove)


# Files for the scorer ---------------------------------------------------------


def report_to_matrix_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The headless conversion into one matrix file; fails on malformed groups."""
    target = scratch_path(spark, "matrix")
    return conversion.report_to_matrix_file(load_table(spark, tables_dir, "corrected_report"), target)


def report_to_matrix_file_clean_runs(
    spark: SparkSession, tables_dir: str, remove: str = EXAMPLE_RUN_PREFIX
) -> DataFrame:
    """The conversion with a literal removed from every run name first."""
    target = scratch_path(spark, "matrix")
    return conversion.report_to_matrix_file(load_table(spark, tables_dir, "corrected_report"), target, remove=remove)


def labelled_matrix_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The conversion with bait labels from the design in the header."""
    target = scratch_path(spark, "matrix")
    return conversion.report_to_matrix_file(
        load_table(spark, tables_dir, "corrected_report"), target, design=_design(spark, tables_dir)
    )


def labelled_matrix_file_derived_baits(spark: SparkSession, tables_dir: str, rule: str = EXAMPLE_BAIT_RULE) -> DataFrame:
    """The conversion with bait labels derived from the run names in the header."""
    report = load_table(spark, tables_dir, "corrected_report")
    runs = clean_report(report).filter("run IS NOT NULL").select("run").distinct()
    return conversion.report_to_matrix_file(report, scratch_path(spark, "matrix"), design=design_ops.derive_baits(runs, rule))


def quarantine_mismatched_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The conversion that sets malformed rows aside instead of failing."""
    target = scratch_path(spark, "matrix")
    quarantine = scratch_path(spark, "quarantine")
    return conversion.quarantine_mismatched_groups(
        _raw_report(spark, tables_dir), target, quarantine
    )


def apportion_shared_intensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The conversion with each peptide's intensity divided among the proteins it may come from."""
    return conversion.apportioned_matrix_file(load_table(spark, tables_dir, "corrected_report"), scratch_path(spark, "matrix"))


def quantile_normalised_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The conversion with all runs brought to one distribution of intensities."""
    return conversion.normalised_matrix_file(load_table(spark, tables_dir, "corrected_report"), scratch_path(spark, "matrix"))


def build_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The protein-by-run matrix as a wide table, one column per run, without the rows of malformed groups."""
    return matrix_ops.wide_matrix(_stats(spark, tables_dir, materialize=True))


def protein_inference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A short list of proteins that explains every detected peptide."""
    raw = _raw_report(spark, tables_dir)
    return infer_proteins(clean_report(raw.withColumn("precursor", F.col("precursor_id"))))


# Overlap analysis ---------------------------------------------------------------


def filter_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Significant rows (score at least 0.75) for every bait."""
    return overlap_ops.filter_hits(_scores(spark, tables_dir))


def prey_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each bait's distinct significant preys."""
    return _sets(spark, tables_dir)


def set_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set size per bait named by the scores or by any panel (0 without hits)."""
    panel_baits = load_table(spark, tables_dir, "bait_panels").select("bait")
    listed = _score_baits(spark, tables_dir).unionByName(panel_baits)
    return overlap_ops.set_sizes(_sets(spark, tables_dir), listed)


def membership_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Union preys by every scored bait, 1 where the prey is in the bait's set."""
    return overlap_ops.membership_matrix(_sets(spark, tables_dir), _score_baits(spark, tables_dir))


def exclusive_intersections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exclusive intersection sizes of all bait combinations."""
    return overlap_ops.exclusive_intersections(_sets(spark, tables_dir))


def top_sets(spark: SparkSession, tables_dir: str, n: int = overlap_ops.DEFAULT_SETS) -> DataFrame:
    """The largest prey sets among all scored baits."""
    sizes = overlap_ops.set_sizes(_sets(spark, tables_dir), _score_baits(spark, tables_dir))
    return overlap_ops.top_sets(sizes, n)


def rank_intersections(spark: SparkSession, tables_dir: str, n: int = overlap_ops.DEFAULT_INTERSECTIONS) -> DataFrame:
    """The largest exclusive intersections of all baits, ranked."""
    return overlap_ops.rank_intersections(overlap_ops.exclusive_intersections(_sets(spark, tables_dir)), n)


def scores_to_overlap_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Threshold, five largest sets, exclusive intersections ranked, top forty."""
    target = scratch_path(spark, "overlap")
    return overlap_analysis.scores_to_overlap_table(_scores(spark, tables_dir), target)


def scores_to_overlap_unlimited(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every combination of every bait, ranked, none dropped."""
    target = scratch_path(spark, "overlap")
    return overlap_analysis.scores_to_overlap_table(
        _scores(spark, tables_dir), target, n_sets=None, n_intersections=None
    )


def panel_bait_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default overlap analysis within each named bait panel."""
    return overlap_analysis.panel_overlap(_scores(spark, tables_dir), load_table(spark, tables_dir, "bait_panels"))


def prey_hit_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many and which baits found each significant prey."""
    return overlap_ops.prey_hit_degree(_sets(spark, tables_dir))


def bait_exclusive_preys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Preys that exactly one bait found."""
    return overlap_ops.bait_exclusive_preys(_sets(spark, tables_dir))


def bait_pair_shared_preys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shared counts and Jaccard for bait pairs with common preys."""
    return overlap_ops.bait_pair_shared_preys(_sets(spark, tables_dir))


def hit_counts_by_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set sizes per bait as the cut-off moves from 0.50 to 0.95."""
    return overlap_ops.hit_counts_by_threshold(_scores(spark, tables_dir))


def top_scored_preys_per_bait(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each bait's ten best-scored preys."""
    return overlap_ops.top_scored_preys(_scores(spark, tables_dir), 10)


def duplicate_score_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs scored more than once and whether they straddle the cut-off."""
    return overlap_ops.duplicate_score_pairs(_scores(spark, tables_dir))


def pair_best_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One best score per bait-prey pair."""
    return overlap_ops.best_pair_scores(_scores(spark, tables_dir))


# Report quality -------------------------------------------------------------------


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, unquantified rows, distinct preys and files per run."""
    return quality_ops.run_summary(_report(spark, tables_dir))


def repeated_report_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report rows occurring more than once, identical in every column."""
    return quality_ops.repeated_rows(load_table(spark, tables_dir, "peptide_report"))


def reexported_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs exported in more than one file, with the latest export."""
    return quality_ops.reexported_runs(_report(spark, tables_dir))


def reexport_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each prey's intensity in a run's first and latest export."""
    return quality_ops.reexport_changes(_report(spark, tables_dir))


def unparsable_quantities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantity texts that do not read as numbers, with their row counts."""
    raw = load_table(spark, tables_dir, "peptide_report")
    return quality_ops.unparsable_values(raw, "quantity")


def run_contaminant_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each run's intensity carried by contaminant accessions."""
    return quality_ops.contaminant_share(_means(spark, tables_dir))


def key_whitespace_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accessions whose raw spellings differ only by surrounding white space."""
    return quality_ops.key_whitespace_variants(_report(spark, tables_dir))


def inconsistent_prey_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Preys whose observations disagree on length."""
    return quality_ops.inconsistent_lengths(observations(_report(spark, tables_dir)))


# The matrix through the design ------------------------------------------------------


def control_background_intensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each matrix prey's mean intensity over the control runs."""
    means = matrix_ops.prey_run_means(_stats(spark, tables_dir, materialize=True))
    return profile_ops.control_background(means, _run_labels(spark, tables_dir, means))


def bait_run_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs and observed preys per bait label."""
    means = matrix_ops.prey_run_means(_stats(spark, tables_dir, materialize=True))
    return profile_ops.bait_run_counts(means, _run_labels(spark, tables_dir, means))


def hit_intensity_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each significant pair's prey intensity over the bait's own runs."""
    means = matrix_ops.prey_run_means(_stats(spark, tables_dir, materialize=True))
    return profile_ops.hit_intensity_profile(_sets(spark, tables_dir), means, _run_labels(spark, tables_dir, means))


def hit_peptide_evidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Significant pairs with the precursors that name the prey alone and with other proteins."""
    raw = _raw_report(spark, tables_dir).withColumn("precursor", F.col("precursor_id"))
    named = materialize_table(named_preys(clean_report(raw).filter("run IS NOT NULL"), ["run", "precursor"]).distinct(), "named_preys")
    labels = design_ops.assign_baits(matrix_ops.matrix_runs(named), _design(spark, tables_dir))
    return profile_ops.hit_peptide_evidence(_sets(spark, tables_dir), named, labels)


def replicate_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every two replicate runs of a bait, with the correlation of their intensities."""
    means = matrix_ops.prey_run_means(_stats(spark, tables_dir, materialize=True))
    return profile_ops.replicate_correlation(means, _run_labels(spark, tables_dir, means))


def bait_control_fold_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each detected bait-prey pair's intensity against the control background (log2 ratio)."""
    means = matrix_ops.prey_run_means(_stats(spark, tables_dir, materialize=True))
    return profile_ops.bait_control_fold_change(means, _run_labels(spark, tables_dir, means))


def bait_control_fdr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs that stand out from the control runs, with the false-discovery rate of accepting them."""
    means = matrix_ops.prey_run_means(_stats(spark, tables_dir, materialize=True))
    return control_fdr(means, _run_labels(spark, tables_dir, means))


def local_control_background(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each bait run's intensities without those of the control run registered last before it."""
    means = matrix_ops.prey_run_means(_stats(spark, tables_dir, materialize=True))
    return profile_ops.local_control_background(means, design_ops.latest_registration(_design(spark, tables_dir)))


def impute_absent_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dense matrix on a log2 scale, with low random values where nothing was measured."""
    stats = _stats(spark, tables_dir, materialize=True)
    means = matrix_ops.prey_run_means(stats)
    return normal_ops.impute_absent(matrix_ops.prey_run_matrix(means, matrix_ops.prey_lengths(stats), matrix_ops.sorted_runs(means)), means)


def prey_saturation_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the number of preys found grows with the number of runs."""
    return normal_ops.saturation_curve(matrix_ops.prey_run_means(_stats(spark, tables_dir, materialize=True)))


def interaction_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reproducibility, abundance, specificity and combined score per bait-prey pair."""
    stats = _stats(spark, tables_dir, materialize=True)
    means = matrix_ops.prey_run_means(stats)
    labels = design_ops.assign_baits(matrix_ops.matrix_runs(means), _design(spark, tables_dir))
    return scoring_ops.interaction_scores(means, matrix_ops.prey_lengths(stats), labels)


def scored_overlap_from_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From the report to the ranked overlap table: the library scores the pairs itself.

    The score table is written too, beside the intersections.
    """
    report = clean_report(spread(load_table(spark, tables_dir, "corrected_report")))
    stats = materialize_table(matrix_ops.cell_stats(observations(report)), "cells", GROUPING_INPUT)
    means = matrix_ops.prey_run_means(stats)
    labels = design_ops.assign_baits(matrix_ops.matrix_runs(means), load_table(spark, tables_dir, "family_design"))
    scores = materialize_table(scoring_ops.family_scores(means, matrix_ops.prey_lengths(stats), labels), "scores")
    return overlap_analysis.scores_to_overlap_table(scores, scratch_path(spark, "overlap"))


def bait_prey_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected components of the significant bait-prey graph."""
    return graph_ops.bait_prey_components(_sets(spark, tables_dir))


def dense_prey_complexes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of preys that the same baits keep pulling out together."""
    return complexes.dense_prey_complexes(_sets(spark, tables_dir))


def shared_prey_combinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every group of baits with several common preys, whoever else found them."""
    return complexes.shared_prey_combinations(_sets(spark, tables_dir))


# Estimates for very large screens ----------------------------------------------------


def approx_distinct_preys_per_bait(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct significant preys per bait."""
    return sketch_ops.approx_distinct_per_group(overlap_ops.filter_hits(_scores(spark, tables_dir)), "bait", "prey")


def approx_run_intensity_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch quartiles of the measured quantities per run."""
    rows = _report(spark, tables_dir).filter(F.col("run").isNotNull())
    values = rows.select("run", parse_number("quantity").alias("value"))
    return sketch_ops.approx_quartiles(values, "run", "value")


def approx_frequent_preys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Preys holding at least 1% of all observations."""
    obs = observations(_report(spark, tables_dir)).filter(F.col("prey").isNotNull())
    return sketch_ops.frequent_items(obs, "prey", 0.01)


def approx_bait_jaccard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bait pairs with similar prey sets, found and estimated by MinHash."""
    return sketch_ops.similar_pairs(_sets(spark, tables_dir), "bait", "prey")
