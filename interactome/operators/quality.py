"""Checks on the report and the matrix: runs, repeats, re-exports, odd values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from interactome.functions import clean_run_name, is_number, strip_space
from interactome.operators.reshape import member_counts, observations, split_aligned


def run_summary(report: DataFrame) -> DataFrame:
    """Per run: report rows, unquantified rows, distinct preys and distinct files.

    One scan and one grouping: each row is expanded into its protein-group
    members (a mismatched row into a single empty member), so it counts once
    as a row through its first member and adds its stripped members to the
    distinct preys.
    """
    counted = member_counts(report.filter(F.col("run").isNotNull()))
    aligned = F.col("_n_accessions") == F.col("_n_mol_weight")
    members = F.when(aligned, F.col("_m_accessions")).otherwise(F.array(F.lit(None).cast("string")))
    unquantified = ~F.coalesce(is_number("quantity"), F.lit(False))
    exploded = counted.select(
        "run", "source_file", unquantified.alias("_unq"), F.posexplode(members).alias("_pos", "_acc")
    )
    first = F.col("_pos") == 0
    return exploded.groupBy("run").agg(
        F.count_if(first).alias("n_rows"),
        F.count_if(first & F.col("_unq")).alias("n_unquantified"),
        F.count_distinct(strip_space("_acc")).alias("n_preys"),
        F.count_distinct("source_file").alias("n_files"),
    )


def repeated_rows(report: DataFrame) -> DataFrame:
    """Groups of rows identical in every column (nulls equal), with their size.

    Rows are brought together before they are counted: hardly any repeat, so counting within each scanned split first
    would hold nearly the whole split in memory and save no shuffling.
    """
    cols = report.columns
    return report.repartition(*cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)


def reexported_runs(report: DataFrame) -> DataFrame:
    """Runs found in more than one export file, first and last landing and the latest file."""
    grouped = report.filter(F.col("run").isNotNull()).groupBy("run").agg(
        F.count_distinct("source_file").alias("n_files"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
        F.max(F.struct("landed_at", "source_file")).alias("_latest"),
    )
    return grouped.filter(F.col("n_files") > 1).select(
        "run", "n_files", "first_landed", "last_landed", F.col("_latest.source_file").alias("latest_file")
    )


def reexport_changes(report: DataFrame) -> DataFrame:
    """What later exports of a run changed: prey, run, first_quantity, latest_quantity, ratio.

    Compares the mean quantities of a run's first and latest export (by landing time, then by name from the same end);
    exports between them don't count.  A prey gained or lost has a null on one side.
    """
    files = report.where("run IS NOT NULL").groupBy("run").agg(
        F.min(F.struct("landed_at", "source_file")).alias("_first"), F.max(F.struct("landed_at", "source_file")).alias("_latest"), F.min("source_file").alias("_a"), F.max("source_file").alias("_b")
    )
    ends = files.where("_a <> _b").select("run", F.col("_first.source_file").alias("_first"), F.col("_latest.source_file").alias("_latest"))
    rows = observations(report).where("prey IS NOT NULL").join(ends, "run")

    def mean_of(end: str) -> Column:
        return F.avg(F.when(F.col("source_file") == F.col(end), F.col("quantity")))

    cells = rows.where("source_file IN (_first, _latest)").groupBy("prey", "run").agg(mean_of("_first").alias("first_quantity"), mean_of("_latest").alias("latest_quantity"))
    ratio = F.when(F.col("first_quantity") != 0, F.col("latest_quantity") / F.col("first_quantity"))
    return cells.select("prey", "run", "first_quantity", "latest_quantity", ratio.alias("ratio"))


def unparsable_values(report: DataFrame, column: str) -> DataFrame:
    """Distinct non-null raw texts of ``column`` that are not numbers, with row counts."""
    c = F.col(column)
    bad = report.filter(c.isNotNull() & ~is_number(c))
    return bad.groupBy(c.alias("value")).agg(F.count(F.lit(1)).alias("n_rows"))


def key_whitespace_variants(report: DataFrame) -> DataFrame:
    """Preys written with two or more raw spellings that differ only in surrounding space."""
    members = split_aligned(report.select("accessions", "mol_weight"), keep_raw=True)
    raw = members.filter(F.col("raw_member").isNotNull()).select(
        F.col("raw_member").alias("raw"), strip_space("raw_member").alias("prey")
    )
    grouped = raw.groupBy("prey").agg(
        F.array_sort(F.collect_set("raw")).alias("raw_forms"), F.count(F.lit(1)).alias("n_rows")
    )
    return grouped.filter(F.size("raw_forms") >= 2)


def inconsistent_lengths(obs: DataFrame) -> DataFrame:
    """Preys whose observations carry two or more distinct lengths."""
    known = obs.filter(F.col("prey").isNotNull() & F.col("length").isNotNull())
    grouped = known.groupBy("prey").agg(
        F.count_distinct("length").alias("n_lengths"),
        F.min("length").alias("min_length"),
        F.max("length").alias("max_length"),
        F.avg("length").alias("mean_length"),
    )
    return grouped.filter(F.col("n_lengths") >= 2)


def detection_frequency(means: DataFrame) -> DataFrame:
    """Runs with a cell per prey, and that count over the number of matrix runs."""
    n_runs = means.select(F.count_distinct("run")).scalar()
    per_prey = means.groupBy("prey").agg(F.count(F.lit(1)).alias("n_runs"))
    return per_prey.select("prey", "n_runs", (F.col("n_runs") / n_runs).alias("run_share"))


# Accession prefix that marks common contaminants (keratins, trypsin...) in search databases.
CONTAMINANT_PREFIX = "CON__"


def contaminant_share(means: DataFrame, prefix: str = CONTAMINANT_PREFIX) -> DataFrame:
    """Per matrix run: preys, contaminant preys and the share of intensity they carry.

    A run whose intensity is mostly contaminants was loaded or digested badly
    and weakens every score built on it.  The share is null for a run whose
    total intensity is 0.
    """
    is_con = F.col("prey").startswith(prefix)
    grouped = means.groupBy("run").agg(
        F.count(F.lit(1)).alias("n_preys"),
        F.count_if(is_con).alias("n_contaminants"),
        F.sum("quantity").alias("total_quantity"),
        F.coalesce(F.sum(F.when(is_con, F.col("quantity"))), F.lit(0.0)).alias("contaminant_quantity"),
    )
    return grouped.withColumn(
        "contaminant_share", F.try_divide(F.col("contaminant_quantity"), F.nullif(F.col("total_quantity"), F.lit(0.0)))
    )


def run_name_cleanup(report: DataFrame, remove: str) -> DataFrame:
    """Each raw run, its name with ``remove`` deleted, how many raw runs merge into it."""
    per_run = report.filter(F.col("run").isNotNull()).groupBy(F.col("run").alias("raw_run")).agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    named = per_run.withColumn("cleaned_run", clean_run_name("raw_run", remove))
    merged = named.groupBy("cleaned_run").agg(F.count(F.lit(1)).alias("n_merged"))
    return named.join(merged, "cleaned_run").select("raw_run", "cleaned_run", "n_merged", "n_rows")


# Reference SQL (DuckDB, tables as views) for the quality queries.
def _obs() -> str:
    from interactome.operators.reshape import OBSERVATIONS_SQL

    return OBSERVATIONS_SQL


def _clean_runs() -> str:
    from interactome.functions.text import sql_missing_to_null

    return f"SELECT *, {sql_missing_to_null('run')} AS clean_run FROM peptide_report"


def _num(expr: str) -> str:
    from interactome.functions.text import sql_parse_number

    return sql_parse_number(expr)


RUN_SUMMARY_SQL = f"""
WITH rows AS (SELECT clean_run AS run, count(*) AS n_rows,
                     count(*) FILTER (WHERE {_num('quantity')} IS NULL) AS n_unquantified,
                     count(DISTINCT source_file) AS n_files
              FROM ({_clean_runs()}) WHERE clean_run IS NOT NULL GROUP BY clean_run),
     obs AS ({_obs()})
SELECT r.run, r.n_rows, r.n_unquantified, coalesce(p.n_preys, 0) AS n_preys, r.n_files
FROM rows r LEFT JOIN (SELECT run, count(DISTINCT prey) AS n_preys FROM obs WHERE prey IS NOT NULL GROUP BY run) p
ON p.run = r.run"""

REPEATED_REPORT_ROWS_SQL = """
SELECT source_file, landed_at, run, accessions, mol_weight, quantity, av_log2_quantity, genes, precursor_id, count(*) AS copies
FROM peptide_report GROUP BY ALL HAVING count(*) > 1"""

REEXPORTED_RUNS_SQL = f"""
SELECT clean_run AS run, count(DISTINCT source_file) AS n_files, min(landed_at) AS first_landed,
       max(landed_at) AS last_landed, arg_max(source_file, (landed_at, source_file)) AS latest_file
FROM ({_clean_runs()}) WHERE clean_run IS NOT NULL GROUP BY clean_run HAVING count(DISTINCT source_file) > 1"""

REEXPORT_CHANGES_SQL = f"""
WITH obs AS ({_obs()}),
ends AS (SELECT clean_run AS run, arg_min(source_file, (landed_at, source_file)) AS first, arg_max(source_file, (landed_at, source_file)) AS latest
         FROM ({_clean_runs()}) WHERE clean_run IS NOT NULL GROUP BY clean_run HAVING count(DISTINCT source_file) > 1),
a AS (SELECT prey, run, avg(quantity) AS q FROM obs JOIN ends USING (run) WHERE source_file = first AND prey IS NOT NULL GROUP BY prey, run),
b AS (SELECT prey, run, avg(quantity) AS q FROM obs JOIN ends USING (run) WHERE source_file = latest AND prey IS NOT NULL GROUP BY prey, run)
SELECT prey, run, a.q AS first_quantity, b.q AS latest_quantity, CASE WHEN a.q <> 0 THEN b.q / a.q END AS ratio
FROM a FULL JOIN b USING (prey, run)"""

UNPARSABLE_QUANTITIES_SQL = f"""
SELECT quantity AS value, count(*) AS n_rows FROM peptide_report
WHERE quantity IS NOT NULL AND {_num('quantity')} IS NULL GROUP BY quantity"""

KEY_WHITESPACE_VARIANTS_SQL = f"""
WITH obs AS ({_obs()})
SELECT prey, list_sort(list(DISTINCT raw_member)) AS raw_forms, count(*) AS n_rows
FROM obs WHERE raw_member IS NOT NULL GROUP BY prey HAVING count(DISTINCT raw_member) >= 2"""

INCONSISTENT_PREY_LENGTHS_SQL = f"""
WITH obs AS ({_obs()})
SELECT prey, count(DISTINCT length) AS n_lengths, min(length) AS min_length, max(length) AS max_length,
       avg(length) AS mean_length
FROM obs WHERE prey IS NOT NULL AND length IS NOT NULL GROUP BY prey HAVING count(DISTINCT length) >= 2"""

RUN_NAME_CLEANUP_SQL = f"""
WITH r AS (SELECT clean_run AS raw_run, replace(clean_run, 'p4100_op1_', '') AS cleaned_run, count(*) AS n_rows
           FROM ({_clean_runs()}) WHERE clean_run IS NOT NULL GROUP BY clean_run)
SELECT raw_run, cleaned_run, count(*) OVER (PARTITION BY cleaned_run) AS n_merged, n_rows FROM r"""

RUN_CONTAMINANT_SHARE_SQL = f"""
WITH obs AS ({_obs()}),
means AS (SELECT prey, run, avg(quantity) AS quantity FROM obs WHERE prey IS NOT NULL AND run IS NOT NULL GROUP BY prey, run)
SELECT run, count(*) AS n_preys, count(*) FILTER (WHERE starts_with(prey, 'CON__')) AS n_contaminants,
       sum(quantity) AS total_quantity,
       coalesce(sum(quantity) FILTER (WHERE starts_with(prey, 'CON__')), 0.0) AS contaminant_quantity,
       coalesce(sum(quantity) FILTER (WHERE starts_with(prey, 'CON__')), 0.0) / nullif(sum(quantity), 0.0) AS contaminant_share
FROM means GROUP BY run"""
