"""Scored interactions to prey sets and their overlaps (the numbers of an UpSet plot).

Intersections are exclusive: a prey found by A, B and C counts for ``A&B&C``
only.  Combinations are formed by grouping each prey's sorted bait list, so
any number of baits works and no power set is ever enumerated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from interactome.functions import strip_space
from interactome.operators.indexing import number_rows

DEFAULT_THRESHOLD = 0.75
DEFAULT_SETS = 5
DEFAULT_INTERSECTIONS = 40
# Cut-offs around the default for the threshold sweep, as decimal literals.
SWEEP_THRESHOLDS = (0.50, 0.55, 0.60, 0.65, 0.70, 0.75, 0.80, 0.85, 0.90, 0.95)


def clean_scores(scores: DataFrame) -> DataFrame:
    """Bait and prey stripped of surrounding white space; a NaN score becomes null."""
    cols = {"bait": strip_space("bait"), "prey": strip_space("prey")}
    if "score" in scores.columns:
        cols["score"] = F.when(~F.isnan("score"), F.col("score"))
    return scores.withColumns(cols)


def filter_hits(scores: DataFrame, baits: Sequence[str] | None = None, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Rows scoring at least ``threshold`` (inclusive) for the listed baits, as (bait, prey).

    ``baits=None`` means every bait; names match exactly.  Repeated rows stay.
    """
    # The cut-off is tested on the stored column, so it reaches the Parquet scan.
    passing = scores.filter(
        F.col("score").isNotNull() & ~F.isnan("score") & (F.col("score") >= F.lit(threshold))
    )
    clean = clean_scores(passing.select("bait", "prey"))
    if baits is not None:
        clean = clean.filter(F.col("bait").isin(list(baits)))
    return clean.select("bait", "prey")


def prey_sets(hits: DataFrame) -> DataFrame:
    """Each bait's distinct significant preys, long form."""
    return hits.select("bait", "prey").distinct()


def set_sizes(sets: DataFrame, baits: DataFrame | None = None) -> DataFrame:
    """Distinct preys per bait; listed ``baits`` (a one-column frame) without hits get 0."""
    sizes = sets.groupBy("bait").agg(F.count(F.lit(1)).alias("size"))
    if baits is None:
        return sizes
    listed = baits.select("bait").distinct()
    return listed.join(sizes, "bait", "left").select("bait", F.coalesce("size", F.lit(0)).cast("long").alias("size"))


def membership_matrix(sets: DataFrame, baits: DataFrame) -> DataFrame:
    """Element-by-set 0/1 matrix in long form over the union of all sets.

    Every union prey gets a row for every listed bait (the dense matrix is the
    requested output), 1 where the prey is in that bait's set.  Only the found pairs
    are shuffled; each prey is spread over the baits afterwards.  The list of baits reaches the driver.
    """
    listed = [r.bait for r in baits.select("bait").distinct().orderBy("bait").collect()]
    union = sets.groupBy("prey").agg(F.collect_set("bait").alias("_found"))
    grid = union.select("prey", "_found", F.explode(F.lit(listed) if listed else F.array().cast("array<string>")).alias("bait"))
    member = F.array_contains("_found", F.col("bait")) & F.col("prey").isNotNull()
    return grid.select("prey", "bait", F.coalesce(member, F.lit(False)).cast("int").alias("member"))


def prey_combinations(sets: DataFrame) -> DataFrame:
    """Per union prey, its sorted bait list, degree and the ``&``-joined label."""
    combos = sets.groupBy("prey").agg(F.array_sort(F.collect_list("bait")).alias("baits"))
    return combos.select(
        "prey",
        "baits",
        F.size("baits").cast("int").alias("degree"),
        F.array_join("baits", "&").alias("sets"),
    )


def exclusive_intersections(sets: DataFrame) -> DataFrame:
    """Per observed bait combination, the preys found by exactly those baits."""
    combos = prey_combinations(sets)
    # By the baits themselves: joined names can read the same.
    return combos.groupBy("baits", "sets", "degree").agg(F.count(F.lit(1)).alias("size")).select("sets", "degree", "size")


def _rank_order() -> list[Column]:
    return [F.col("size").desc(), F.col("degree").asc(), F.col("sets").asc()]


def rank_intersections(counts: DataFrame, n: int | None = DEFAULT_INTERSECTIONS) -> DataFrame:
    """Order by falling size, then degree, then name; keep the first ``n`` (all if None)."""
    ordered = counts.orderBy(*_rank_order())
    if n is not None:
        ordered = ordered.limit(n)
        # At most n rows remain, so one ranking task is enough.
        w = Window.orderBy(*_rank_order())
        return ordered.select(F.row_number().over(w).alias("rank"), "sets", "degree", "size")
    numbered = number_rows(counts, _rank_order(), "rank", 1)
    return numbered.select(F.col("rank").cast("int").alias("rank"), "sets", "degree", "size")


def top_sets(sizes: DataFrame, n: int = DEFAULT_SETS) -> DataFrame:
    """The ``n`` largest sets, ties by bait name, ranked from 1."""
    order = [F.col("size").desc(), F.col("bait").asc()]
    top = sizes.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "bait", "size")


def restrict_sets(sets: DataFrame, baits: DataFrame) -> DataFrame:
    """Only the sets of the given baits."""
    return sets.join(baits.select("bait"), "bait", "left_semi")


def prey_hit_degree(sets: DataFrame) -> DataFrame:
    """Per union prey: how many baits found it and which (its exclusive combination)."""
    return prey_combinations(sets).select("prey", "degree", "sets")


def bait_exclusive_preys(sets: DataFrame) -> DataFrame:
    """Preys that exactly one bait found, with that bait."""
    single = sets.groupBy("prey").agg(F.count(F.lit(1)).alias("_n"), F.min("bait").alias("bait"))
    return single.filter(F.col("_n") == 1).select("bait", "prey")


def bait_pair_shared_preys(sets: DataFrame) -> DataFrame:
    """Shared prey counts, set sizes and Jaccard for every pair of baits sharing a prey.

    Preys with identical bait lists are counted together first, so a pair is
    produced once per distinct combination, not once per prey; pair
    generation of one large combination is spread over tasks by position.
    """
    combos = prey_combinations(sets).groupBy("baits").agg(F.count(F.lit(1)).alias("n_preys"))
    firsts = combos.select("baits", "n_preys", F.posexplode("baits").alias("_i", "bait_a"))
    firsts = firsts.repartition("baits", "_i")
    rest = F.slice("baits", F.col("_i") + 2, F.size("baits") - F.col("_i") - 1)
    pairs = firsts.select("bait_a", F.explode(rest).alias("bait_b"), "n_preys")
    shared = pairs.groupBy("bait_a", "bait_b").agg(F.sum("n_preys").alias("shared"))
    sizes = set_sizes(sets)
    out = shared.join(sizes.toDF("bait_a", "size_a"), "bait_a").join(sizes.toDF("bait_b", "size_b"), "bait_b")
    jaccard = F.col("shared") / (F.col("size_a") + F.col("size_b") - F.col("shared"))
    return out.select("bait_a", "bait_b", "shared", "size_a", "size_b", jaccard.alias("jaccard"))


def best_pair_scores(scores: DataFrame) -> DataFrame:
    """One row per (bait, prey): best valid score, least gene symbol, row count."""
    return clean_scores(scores).groupBy("bait", "prey").agg(
        F.min("prey_gene").alias("prey_gene"),
        F.max("score").alias("score"),
        F.count(F.lit(1)).alias("n_rows"),
    ).select("bait", "prey", "prey_gene", "score", "n_rows")


def duplicate_score_pairs(scores: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Pairs returned more than once, their valid score range and whether they straddle the cut-off."""
    passes = F.col("score") >= F.lit(threshold)
    grouped = clean_scores(scores).groupBy("bait", "prey").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("score").alias("n_scores"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
        F.coalesce(F.bool_or(passes), F.lit(False)).alias("passes"),
        F.coalesce(F.bool_or(F.col("score").isNotNull() & ~passes), F.lit(False)).alias("_fails"),
    )
    return grouped.filter(F.col("n_rows") > 1).select(
        "bait", "prey", "n_rows", "n_scores", "min_score", "max_score", "passes",
        (F.col("passes") & F.col("_fails")).alias("splits"),
    )


def top_scored_preys(scores: DataFrame, n: int = 10) -> DataFrame:
    """Each bait's ``n`` best-scored preys (best row per pair), ties by prey name."""
    best = clean_scores(scores).filter(F.col("score").isNotNull()).groupBy("bait", "prey").agg(
        F.max("score").alias("score")
    )
    w = Window.partitionBy("bait").orderBy(F.col("score").desc(), F.col("prey").asc())
    ranked = best.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
    return ranked.select("bait", "rank", "prey", "score")


def hit_counts_by_threshold(scores: DataFrame, thresholds: Sequence[float] = SWEEP_THRESHOLDS) -> DataFrame:
    """Distinct preys per bait passing each cut-off; every bait appears at every cut-off."""
    best = clean_scores(scores).groupBy("bait", "prey").agg(F.max("score").alias("score"))
    counts = best.groupBy("bait").agg(
        *[F.count_if(F.col("score") >= F.lit(t)).alias(f"_n{i}") for i, t in enumerate(thresholds)]
    )
    rows = F.array(
        *[
            F.struct(F.lit(float(t)).alias("threshold"), F.col(f"_n{i}").cast("long").alias("n_preys"))
            for i, t in enumerate(thresholds)
        ]
    )
    return counts.select("bait", F.inline(rows))


def overlap_table(
    sets: DataFrame,
    baits: DataFrame,
    n_sets: int | None = DEFAULT_SETS,
    n_intersections: int | None = DEFAULT_INTERSECTIONS,
) -> tuple[DataFrame, DataFrame]:
    """Ranked exclusive intersections among the ``n_sets`` largest sets of ``baits``.

    Returns (ranked intersections, sizes of the kept baits).  Preys held by
    none of the kept baits disappear, as combinations are judged among the
    kept baits only.  ``None`` lifts either limit.
    """
    sizes = set_sizes(sets, baits)
    if n_sets is None:
        kept = sizes.select(F.lit(None).cast("int").alias("rank"), "bait", "size")
        kept_sets = sets.join(baits.select("bait").distinct(), "bait", "left_semi")
    else:
        kept = top_sets(sizes, n_sets)
        kept_sets = restrict_sets(sets, kept)
    ranked = rank_intersections(exclusive_intersections(kept_sets), n_intersections)
    return ranked, kept


# Reference SQL (DuckDB, tables as views) for the overlap queries.
def _ws(expr: str) -> str:
    from interactome.functions.text import sql_strip_space

    return sql_strip_space(expr)


_CLEAN_SCORES = f"SELECT {_ws('bait')} AS bait, {_ws('prey')} AS prey, prey_gene, CASE WHEN isnan(score) OR lower(CAST(score AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE score END AS score FROM interaction_scores"
SETS_CTES = f"""scores AS ({_CLEAN_SCORES}),
hits AS (SELECT bait, prey FROM scores WHERE score >= 0.75),
sets AS (SELECT DISTINCT bait, prey FROM hits),
combos AS (SELECT prey, CAST(count(*) AS INTEGER) AS degree, string_agg(bait, '&' ORDER BY bait) AS sets FROM sets GROUP BY prey),
inter AS (SELECT sets, degree, count(*) AS size FROM combos GROUP BY sets, degree)"""
_SETS = "WITH " + SETS_CTES

FILTER_HITS_SQL = f"{_SETS} SELECT bait, prey FROM hits"

PREY_SETS_SQL = f"{_SETS} SELECT bait, prey FROM sets"

SET_SIZES_SQL = f"""{_SETS}
SELECT b.bait, coalesce(s.size, 0) AS size
FROM (SELECT bait FROM scores UNION SELECT bait FROM bait_panels) b
LEFT JOIN (SELECT bait, count(*) AS size FROM sets GROUP BY bait) s ON s.bait = b.bait"""

MEMBERSHIP_MATRIX_SQL = f"""{_SETS}
SELECT p.prey, b.bait, CAST(CASE WHEN s.prey IS NULL THEN 0 ELSE 1 END AS INTEGER) AS member
FROM (SELECT DISTINCT prey FROM sets) p CROSS JOIN (SELECT DISTINCT bait FROM scores) b
LEFT JOIN sets s ON s.prey = p.prey AND s.bait = b.bait"""

EXCLUSIVE_INTERSECTIONS_SQL = f"{_SETS} SELECT sets, degree, size FROM inter"

TOP_SETS_SQL = f"""{_SETS}
SELECT CAST(row_number() OVER (ORDER BY size DESC, bait) AS INTEGER) AS rank, bait, size FROM (
  SELECT b.bait, coalesce(s.size, 0) AS size FROM (SELECT DISTINCT bait FROM scores) b
  LEFT JOIN (SELECT bait, count(*) AS size FROM sets GROUP BY bait) s ON s.bait = b.bait)
ORDER BY size DESC, bait LIMIT 5"""

_RANKED = "SELECT CAST(row_number() OVER (ORDER BY size DESC, degree, sets) AS INTEGER) AS rank, sets, degree, size FROM inter"

RANK_INTERSECTIONS_SQL = f"{_SETS} SELECT * FROM ({_RANKED}) WHERE rank <= 40"

SCORES_TO_OVERLAP_UNLIMITED_SQL = f"{_SETS} {_RANKED}"

SCORES_TO_OVERLAP_TABLE_SQL = f"""{_SETS},
kept AS (SELECT bait FROM (SELECT b.bait, coalesce(s.size, 0) AS size FROM (SELECT DISTINCT bait FROM scores) b
         LEFT JOIN (SELECT bait, count(*) AS size FROM sets GROUP BY bait) s ON s.bait = b.bait)
         ORDER BY size DESC, bait LIMIT 5),
kc AS (SELECT prey, CAST(count(*) AS INTEGER) AS degree, string_agg(bait, '&' ORDER BY bait) AS sets
       FROM sets WHERE bait IN (SELECT bait FROM kept) GROUP BY prey),
ki AS (SELECT sets, degree, count(*) AS size FROM kc GROUP BY sets, degree)
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY size DESC, degree, sets) AS INTEGER) AS rank, sets, degree, size FROM ki)
WHERE rank <= 40"""

PANEL_BAIT_OVERLAP_SQL = f"""{_SETS},
members AS (SELECT DISTINCT panel_id, bait FROM bait_panels),
sized AS (SELECT m.panel_id, m.bait, coalesce(s.size, 0) AS size FROM members m
          LEFT JOIN (SELECT bait, count(*) AS size FROM sets GROUP BY bait) s ON s.bait = m.bait),
kept AS (SELECT panel_id, bait FROM (SELECT *, row_number() OVER (PARTITION BY panel_id ORDER BY size DESC, bait) AS r FROM sized) WHERE r <= 5),
pc AS (SELECT k.panel_id, s.prey, CAST(count(*) AS INTEGER) AS degree, string_agg(s.bait, '&' ORDER BY s.bait) AS sets
       FROM kept k JOIN sets s ON s.bait = k.bait GROUP BY k.panel_id, s.prey),
pi AS (SELECT panel_id, sets, degree, count(*) AS size FROM pc GROUP BY panel_id, sets, degree)
SELECT panel_id, rank, sets, degree, size FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY panel_id ORDER BY size DESC, degree, sets) AS INTEGER) AS rank FROM pi)
WHERE rank <= 40"""

PREY_HIT_DEGREE_SQL = f"{_SETS} SELECT prey, degree, sets FROM combos"

BAIT_EXCLUSIVE_PREYS_SQL = f"{_SETS} SELECT sets AS bait, prey FROM combos WHERE degree = 1"

BAIT_PAIR_SHARED_PREYS_SQL = f"""{_SETS},
sizes AS (SELECT bait, count(*) AS size FROM sets GROUP BY bait),
shared AS (SELECT a.bait AS bait_a, b.bait AS bait_b, count(*) AS shared FROM sets a JOIN sets b
           ON a.prey = b.prey AND a.bait < b.bait GROUP BY a.bait, b.bait)
SELECT bait_a, bait_b, shared, sa.size AS size_a, sb.size AS size_b, shared / (sa.size + sb.size - shared) AS jaccard
FROM shared JOIN sizes sa ON sa.bait = bait_a JOIN sizes sb ON sb.bait = bait_b"""

HIT_COUNTS_BY_THRESHOLD_SQL = f"""{_SETS},
best AS (SELECT bait, prey, max(score) AS score FROM scores GROUP BY bait, prey),
t AS (SELECT unnest([0.50, 0.55, 0.60, 0.65, 0.70, 0.75, 0.80, 0.85, 0.90, 0.95]::DOUBLE[]) AS threshold)
SELECT b.bait, t.threshold, count(*) FILTER (WHERE best.score >= t.threshold) AS n_preys
FROM (SELECT DISTINCT bait FROM scores) b CROSS JOIN t JOIN best ON best.bait = b.bait
GROUP BY b.bait, t.threshold"""

TOP_SCORED_PREYS_PER_BAIT_SQL = f"""{_SETS}
SELECT bait, rank, prey, score FROM (
  SELECT bait, prey, score, CAST(row_number() OVER (PARTITION BY bait ORDER BY score DESC, prey) AS INTEGER) AS rank
  FROM (SELECT bait, prey, max(score) AS score FROM scores WHERE score IS NOT NULL GROUP BY bait, prey))
WHERE rank <= 10"""

DUPLICATE_SCORE_PAIRS_SQL = f"""{_SETS}
SELECT bait, prey, count(*) AS n_rows, count(DISTINCT score) AS n_scores, min(score) AS min_score, max(score) AS max_score,
       coalesce(bool_or(score >= 0.75), false) AS passes,
       coalesce(bool_or(score >= 0.75), false) AND coalesce(bool_or(score < 0.75), false) AS splits
FROM scores GROUP BY bait, prey HAVING count(*) > 1"""

PAIR_BEST_SCORES_SQL = f"""{_SETS}
SELECT bait, prey, min(prey_gene) AS prey_gene, max(score) AS score, count(*) AS n_rows FROM scores GROUP BY bait, prey"""
