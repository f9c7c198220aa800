"""Runs and their baits: the design table, derived labels and the file header."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from interactome.functions import PLACEHOLDER_BAIT


def latest_registration(design: DataFrame) -> DataFrame:
    """Per run, the usable design row registered last (ties to the larger sample_id).

    Rows with a null bait are ignored.  A max over a struct keeps this a
    partial aggregate, so a run registered many times costs no more than one.
    Only run and bait are required; a plain list of labels is a design too.
    """
    types = {"registered_at": "timestamp", "sample_id": "long", "bait_sims": "string", "condition": "string"}
    design = design.withColumns({c: F.lit(None).cast(t) for c, t in types.items() if c not in design.columns})
    usable = design.filter(F.col("bait").isNotNull())
    latest = usable.groupBy("run").agg(
        F.max(F.struct("registered_at", "sample_id", "bait", "bait_sims", "condition")).alias("_l")
    )
    return latest.select(
        "run",
        F.col("_l.bait").alias("bait"),
        F.coalesce(F.col("_l.bait_sims"), F.col("_l.bait")).alias("bait_sims"),
        F.col("_l.condition").alias("condition"),
        F.col("_l.registered_at").alias("registered_at"),
    )


def assign_baits(runs: DataFrame, design: DataFrame | None) -> DataFrame:
    """Label each run with bait, bait_sims and condition; unregistered runs get the placeholder."""
    if design is None:
        return runs.select(
            "run",
            F.lit(PLACEHOLDER_BAIT).alias("bait"),
            F.lit(PLACEHOLDER_BAIT).alias("bait_sims"),
            F.lit(None).cast("string").alias("condition"),
        )
    labelled = runs.join(latest_registration(design), "run", "left")
    return labelled.select(
        "run",
        F.coalesce("bait", F.lit(PLACEHOLDER_BAIT)).alias("bait"),
        F.coalesce("bait_sims", F.lit(PLACEHOLDER_BAIT)).alias("bait_sims"),
        "condition",
    )


def derive_baits(runs: DataFrame, rule: str | Callable[[Column], Column] | None = None) -> DataFrame:
    """A design derived from run names: one bait label per run.

    ``rule`` is a regular expression whose first capture, found anywhere in
    the name, is the bait; or a function from the run column to a bait
    column (any Spark expression, or a caller's vectorised UDF); or None,
    which labels every run with the placeholder.  A name that gives no match
    or an empty or null bait gets the placeholder.  ``bait_sims`` equals
    ``bait``, so the result labels each run exactly once.
    """
    if rule is None:
        found = F.lit(None).cast("string")
    elif isinstance(rule, str):
        found = F.regexp_extract("run", rule, 1)
    else:
        found = rule(F.col("run"))
    bait = F.when(found != "", found).otherwise(F.lit(PLACEHOLDER_BAIT))
    return runs.select("run", bait.alias("bait"), bait.alias("bait_sims"))


# Leading fields of the three header lines of the scorer's matrix file, before one field per run.
HEADER_RUNS = ("#", "#", "#", "Exps")
HEADER_BAITS = ("#", "#", "#", "Baits")
HEADER_BAIT_SIMS = ("Prey", "#", "Length", "BaitSims")


def header_lines(labels: DataFrame) -> DataFrame:
    """The three header lines of the matrix file from (run, bait, bait_sims).

    Runs sort in binary order; fields are joined by tabs and never quoted.
    The run labels are gathered into one row, as the header lines themselves
    list every run.
    """
    gathered = labels.agg(F.array_sort(F.collect_list(F.struct("run", "bait", "bait_sims"))).alias("l"))

    def line(fixed, field):
        values = F.transform("l", lambda x: x[field])
        return F.concat_ws("\t", *[F.lit(v) for v in fixed], values)

    return gathered.select(
        F.inline(
            F.array(
                F.struct(F.lit(1).alias("line_no"), line(HEADER_RUNS, "run").alias("line")),
                F.struct(F.lit(2).alias("line_no"), line(HEADER_BAITS, "bait").alias("line")),
                F.struct(F.lit(3).alias("line_no"), line(HEADER_BAIT_SIMS, "bait_sims").alias("line")),
            )
        )
    )


def design_conflicts(design: DataFrame) -> DataFrame:
    """Runs registered with two or more distinct (bait, bait_sims) labels, and the latest bait."""
    return (
        design.groupBy("run")
        .agg(
            F.count(F.lit(1)).alias("n_registrations"),
            F.size(F.collect_set(F.struct("bait", "bait_sims"))).cast("long").alias("n_labels"),
            F.max(F.struct("registered_at", "sample_id", "bait")).alias("_l"),
        )
        .filter(F.col("n_labels") >= 2)
        .select("run", "n_registrations", "n_labels", F.col("_l.bait").alias("chosen_bait"))
    )


def design_coverage(report_runs: DataFrame, design: DataFrame) -> DataFrame:
    """Report runs against design registrations, exact names, in either or both."""
    rep = report_runs.filter(F.col("run").isNotNull()).groupBy("run").agg(F.count(F.lit(1)).alias("n_rows"))
    reg = design.groupBy("run").agg(F.count(F.lit(1)).alias("n_registrations"))
    both = rep.join(reg, "run", "full")
    return both.select(
        "run",
        F.col("n_rows").isNotNull().alias("in_report"),
        F.col("n_registrations").isNotNull().alias("in_design"),
        F.coalesce("n_registrations", F.lit(0)).cast("long").alias("n_registrations"),
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
    )


# Reference SQL (DuckDB, tables as views) for the design queries.
def _labels_sql() -> str:
    from interactome.operators.matrix import PREY_RUN_MEANS_SQL

    return f"""WITH means AS ({PREY_RUN_MEANS_SQL}),
runs AS (SELECT DISTINCT run FROM means),
latest AS (SELECT run, bait, coalesce(bait_sims, bait) AS bait_sims, condition FROM (
    SELECT *, row_number() OVER (PARTITION BY run ORDER BY registered_at DESC, sample_id DESC) AS rn
    FROM run_design WHERE bait IS NOT NULL) WHERE rn = 1),
labels AS (SELECT r.run, coalesce(l.bait, '{PLACEHOLDER_BAIT}') AS bait,
                  coalesce(l.bait_sims, '{PLACEHOLDER_BAIT}') AS bait_sims, l.condition
           FROM runs r LEFT JOIN latest l ON l.run = r.run)"""


RUN_BAIT_ASSIGNMENT_SQL = _labels_sql() + " SELECT run, bait, bait_sims, condition FROM labels"

MATRIX_HEADER_ROWS_SQL = _labels_sql() + """
SELECT 1 AS line_no, concat_ws(chr(9), '#', '#', '#', 'Exps', string_agg(run, chr(9) ORDER BY run)) AS line FROM labels
UNION ALL SELECT 2, concat_ws(chr(9), '#', '#', '#', 'Baits', string_agg(bait, chr(9) ORDER BY run)) FROM labels
UNION ALL SELECT 3, concat_ws(chr(9), 'Prey', '#', 'Length', 'BaitSims', string_agg(bait_sims, chr(9) ORDER BY run)) FROM labels"""

DESIGN_CONFLICTS_SQL = """
SELECT run, count(*) AS n_registrations, count(DISTINCT {'b': bait, 's': bait_sims}) AS n_labels,
       arg_max(bait, (registered_at, sample_id)) AS chosen_bait
FROM run_design GROUP BY run HAVING count(DISTINCT {'b': bait, 's': bait_sims}) >= 2"""


def _design_coverage_sql() -> str:
    from interactome.functions.text import sql_missing_to_null

    return f"""
WITH rep AS (SELECT run, count(*) AS n_rows FROM (SELECT {sql_missing_to_null('run')} AS run FROM peptide_report)
             WHERE run IS NOT NULL GROUP BY run),
     reg AS (SELECT run, count(*) AS n_registrations FROM run_design GROUP BY run)
SELECT coalesce(rep.run, reg.run) AS run, rep.run IS NOT NULL AS in_report, reg.run IS NOT NULL AS in_design,
       coalesce(reg.n_registrations, 0) AS n_registrations, coalesce(rep.n_rows, 0) AS n_rows
FROM rep FULL OUTER JOIN reg ON rep.run = reg.run"""


DESIGN_COVERAGE_SQL = _design_coverage_sql()


DERIVE_RUN_BAITS_SQL = _labels_sql() + f"""
SELECT run,
       CASE WHEN regexp_extract(run, '_\\d+_([^_]+)_r\\d+(\\.raw)?$', 1) <> ''
            THEN regexp_extract(run, '_\\d+_([^_]+)_r\\d+(\\.raw)?$', 1) ELSE '{PLACEHOLDER_BAIT}' END AS bait,
       CASE WHEN regexp_extract(run, '_\\d+_([^_]+)_r\\d+(\\.raw)?$', 1) <> ''
            THEN regexp_extract(run, '_\\d+_([^_]+)_r\\d+(\\.raw)?$', 1) ELSE '{PLACEHOLDER_BAIT}' END AS bait_sims
FROM runs"""
