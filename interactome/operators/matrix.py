"""From clean observations to the protein-by-run intensity matrix.

The matrix stays long (one row per observed prey and run) until the very end:
the wide file is produced line by line, never through a pivot, so the number
of runs is not limited by pivot discovery.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from interactome.functions import format_number, quote_field
from interactome.operators.indexing import number_rows
from interactome.operators.reshape import OBSERVATIONS_SQL


def drop_null_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose grouping keys are all present."""
    keep = F.lit(True)
    for k in keys:
        keep = keep & F.col(k).isNotNull()
    return df.filter(keep)


def cell_stats(obs: DataFrame) -> DataFrame:
    """One pass over observations grouped by (prey, run), null runs kept.

    Holds the quantity sum and count for the means and the length sum and
    count for the lengths, so neither needs a second split of the report.
    Observations carrying a ``mismatched`` flag (see
    :func:`interactome.operators.reshape.observations`) are grouped by it
    too, the malformed rows under a null prey, so the same pass counts them.
    """
    if "mismatched" in obs.columns:
        kept = obs.filter(F.col("prey").isNotNull() | F.col("mismatched"))
        keys = ["prey", "run", "mismatched"]
    else:
        kept = drop_null_keys(obs, ["prey"])
        keys = ["prey", "run"]
    return (
        kept.groupBy(*keys)
        .agg(
            F.sum("quantity").alias("q_sum"),
            F.count(F.lit(1)).alias("n_obs"),
            F.sum("length").alias("len_sum"),
            F.count("length").alias("len_n"),
            F.count_if(F.col("quantified")).alias("n_quantified"),
        )
    )


def with_cells(stats: DataFrame, cells: DataFrame) -> DataFrame:
    """The grouped cells with the preys' lengths as before, but with ``cells`` (prey, run, quantity) as the matrix's values."""
    nothing = F.lit(None).cast("double")
    values = cells.select("prey", "run", F.col("quantity").alias("q_sum"), F.lit(1).cast("long").alias("n_obs"), nothing.alias("len_sum"), F.lit(0).cast("long").alias("len_n"))
    lengths = stats.select("prey", F.lit(None).cast("string").alias("run"), nothing.alias("q_sum"), F.lit(1).cast("long").alias("n_obs"), "len_sum", "len_n")
    return values.unionByName(lengths)


def prey_run_means(stats: DataFrame) -> DataFrame:
    """Mean quantity per observed (prey, run): the matrix's measured cells."""
    return drop_null_keys(stats, ["run"]).select(
        "prey", "run", (F.col("q_sum") / F.col("n_obs")).alias("quantity"), "n_obs"
    )


def prey_lengths(stats: DataFrame) -> DataFrame:
    """Row-weighted mean of floored lengths per prey, whatever the run (null runs too)."""
    return stats.groupBy("prey").agg(
        F.try_divide(F.sum("len_sum"), F.sum("len_n").cast("double")).alias("length")
    )


def matrix_runs(means: DataFrame) -> DataFrame:
    """Distinct run columns of the matrix."""
    return means.select("run").distinct()


def matrix_preys(means: DataFrame, lengths: DataFrame) -> DataFrame:
    """Distinct preys of the matrix (seen with a non-null run), with their length."""
    return means.select("prey").distinct().join(lengths, "prey", "left")


def prey_run_matrix(means: DataFrame, lengths: DataFrame, runs: list[str]) -> DataFrame:
    """Dense long matrix: every matrix prey by every run, absent cells 0.0.

    Only measured cells are shuffled; each prey is spread over the runs afterwards.
    """
    vectors = prey_intensity_vectors(means, lengths, runs)
    cells = vectors.select("prey", "length", F.posexplode("intensities").alias("place", "quantity"))
    return cells.select("prey", F.get(_names(runs), F.col("place")).alias("run"), "quantity", "length")


def sorted_runs(means: DataFrame) -> list[str]:
    """Matrix run names in binary order: the columns of a file line.  Only names reach the driver."""
    return [r.run for r in matrix_runs(means).orderBy("run").collect()]


def _names(runs: list[str]) -> Column:
    return F.lit(runs) if runs else F.array().cast("array<string>")


def _placed(rows: DataFrame, runs: list[str]) -> DataFrame:
    """Add ``place``, the run's position in ``runs``; null for a null run."""
    places = rows.sparkSession.range(1).select(F.posexplode(_names(runs)).alias("place", "run"))
    return rows.join(places, "run", "left")


def _aligned(n_runs: int, fill: float = 0.0) -> Column:
    """``cells``, sorted (place, quantity) pairs, as one quantity per run with ``fill`` in the gaps.

    Each cell brings the zeros before it, so a line takes one pass however many runs there are.
    """

    def zeros(n: Column) -> Column:
        return F.array_repeat(F.lit(float(fill)), n.cast("int"))

    def before(i: Column) -> Column:
        return F.coalesce(F.get("cells", i - 1)["place"], F.lit(-1))

    filled = F.transform("cells", lambda c, i: F.concat(zeros(c["place"] - before(i) - 1), F.array(c["quantity"])))
    return F.concat(F.flatten(filled), zeros(F.lit(n_runs - 1) - before(F.size("cells"))))


def prey_intensity_vectors(means: DataFrame, lengths: DataFrame, runs: list[str]) -> DataFrame:
    """One row per prey: its quantities as an array aligned with ``runs``."""
    cells = F.sort_array(F.collect_list(F.struct("place", "quantity"))).alias("cells")
    grouped = _placed(means, runs).groupBy("prey").agg(cells)
    return grouped.join(lengths, "prey", "left").select("prey", "length", _aligned(len(runs)).alias("intensities"))


def matrix_rows(stats: DataFrame, runs: list[str]) -> DataFrame:
    """Per matrix prey, its means with their places in ``runs`` and its length, in one grouping of the cells.

    Cells with a null run count for the length only; a prey without any run
    is not a matrix prey.
    """
    cell = F.when(F.col("place").isNotNull(), F.struct("place", (F.col("q_sum") / F.col("n_obs")).alias("quantity")))
    grouped = _placed(stats, runs).groupBy("prey").agg(
        F.sort_array(F.collect_list(cell)).alias("cells"),
        F.try_divide(F.sum("len_sum"), F.sum("len_n").cast("double")).alias("length"),
    )
    return grouped.filter(F.size("cells") > 0)


# Leading columns of the scorer's matrix, before one column per run.
FIXED_COLUMNS = ("Prey", "#", "Length", "BaitSims")


def check_run_columns(runs: list[str]) -> None:
    """Refuse run names that cannot be DataFrame columns next to the fixed ones.

    Spark resolves column names without regard to case, so a run named like a
    fixed column, or two runs differing only in case, would be ambiguous.  The
    text file accepts such names; only the wide DataFrame refuses them.
    """
    seen: dict[str, str] = {}
    for name in list(FIXED_COLUMNS) + runs:
        key = name.lower()
        if key in seen:
            raise ValueError(f"run name {name!r} clashes with column {seen[key]!r} in the wide matrix")
        seen[key] = name


def pivot_runs(cells: DataFrame, runs: list[str], fill: float = 0.0) -> DataFrame:
    """Long cells (prey, run, quantity) to one row per prey and one column per run.

    One grouping by prey lines its cells up with ``runs``, so there is no pivot
    discovery and each column is read by its place; absent cells get ``fill``.
    """
    check_run_columns(runs)
    placed = _placed(cells, runs).filter("place IS NOT NULL")
    grouped = placed.groupBy("prey").agg(F.sort_array(F.collect_list(F.struct("place", "quantity"))).alias("cells"))
    values = [F.get("values", F.lit(i)).alias(r) for i, r in enumerate(runs)]
    return grouped.select(F.col("prey").alias("Prey"), _aligned(len(runs), fill).alias("values")).select("Prey", *values)


def attach_length(matrix: DataFrame, lengths: DataFrame) -> DataFrame:
    """Left-join each prey's length onto the wide matrix."""
    return matrix.join(lengths.select(F.col("prey").alias("Prey"), F.col("length").alias("Length")), "Prey", "left")


def add_marker_columns(matrix: DataFrame) -> DataFrame:
    """The scorer's constant ``#`` and ``BaitSims`` columns."""
    return matrix.withColumns({"#": F.lit("#"), "BaitSims": F.lit("#")})


def order_matrix_columns(matrix: DataFrame) -> DataFrame:
    """Fixed columns first, then the run columns in binary order."""
    runs = sorted(c for c in matrix.columns if c not in FIXED_COLUMNS)
    return matrix.select(*[F.col(f"`{c}`") for c in (*FIXED_COLUMNS, *runs)])


def sort_preys(matrix: DataFrame) -> DataFrame:
    """Rows in binary order of the prey accession."""
    return matrix.orderBy("Prey")


def wide_matrix(stats: DataFrame) -> DataFrame:
    """The scorer's matrix as a DataFrame: Prey, #, Length, BaitSims, one column per run."""
    means = prey_run_means(stats)
    wide = pivot_runs(means, sorted_runs(means))
    return sort_preys(order_matrix_columns(add_marker_columns(attach_length(wide, prey_lengths(stats)))))


def matrix_body(stats: DataFrame, runs: list[str], first_line: int = 4) -> DataFrame:
    """Body lines of the matrix file, numbered in binary prey order from ``first_line``.

    Each line is prey, ``#``, length (empty if null), ``#``, then one mean per
    run in the order of ``runs``; a prey with a tab, quote or line break is
    quoted.
    """
    values = F.array_join(F.transform(_aligned(len(runs)), lambda q: format_number(q)), "\t")
    length_text = F.coalesce(format_number("length"), F.lit(""))
    parts = [quote_field("prey"), F.lit("#"), length_text, F.lit("#")]
    line = F.concat_ws("\t", *parts) if not runs else F.concat_ws("\t", *parts, values)
    rows = matrix_rows(stats, runs)
    # Number the prey keys alone (range partitioning samples its input), then
    # attach each wide line once.
    numbered = number_rows(stats.filter("run IS NOT NULL").select("prey").distinct(), ["prey"], "line_no", first_line)
    return rows.select("prey", line.alias("line")).join(numbered, "prey").select("line_no", "line")


# Reference SQL (DuckDB, tables as views) for the matrix queries.
_CELLS = f"WITH obs AS ({OBSERVATIONS_SQL}), cells AS (SELECT prey, run, avg(quantity) AS quantity, count(*) AS n_obs, count(*) FILTER (WHERE quantified) AS n_quantified FROM obs WHERE prey IS NOT NULL AND run IS NOT NULL GROUP BY prey, run), lengths AS (SELECT prey, avg(length) AS length FROM obs WHERE prey IS NOT NULL GROUP BY prey)"

PREY_RUN_MEANS_SQL = f"{_CELLS} SELECT prey, run, quantity, n_obs FROM cells"

PREY_LENGTHS_SQL = f"{_CELLS} SELECT prey, length FROM lengths"

PREY_RUN_ROW_COUNTS_SQL = f"{_CELLS} SELECT prey, run, n_obs, n_quantified FROM cells"

PREY_RUN_MATRIX_SQL = f"""{_CELLS}
SELECT p.prey, r.run, coalesce(c.quantity, 0.0) AS quantity, l.length
FROM (SELECT DISTINCT prey FROM cells) p CROSS JOIN (SELECT DISTINCT run FROM cells) r
LEFT JOIN cells c ON c.prey = p.prey AND c.run = r.run
LEFT JOIN lengths l ON l.prey = p.prey"""

PREY_DETECTION_FREQUENCY_SQL = f"""{_CELLS}
SELECT prey, count(*) AS n_runs, count(*) / (SELECT count(DISTINCT run) FROM cells) AS run_share
FROM cells GROUP BY prey"""

PREY_INTENSITY_VECTORS_SQL = f"""{_CELLS}
SELECT p.prey, l.length, list(coalesce(c.quantity, 0.0) ORDER BY r.run) AS intensities
FROM (SELECT DISTINCT prey FROM cells) p CROSS JOIN (SELECT DISTINCT run FROM cells) r
LEFT JOIN cells c ON c.prey = p.prey AND c.run = r.run
LEFT JOIN lengths l ON l.prey = p.prey
GROUP BY p.prey, l.length"""
