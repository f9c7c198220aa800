"""Bait-prey interaction scores from the intensity matrix.

Three components per pair, after the published mass-spectrometry interaction
statistics (Jäger et al., Nature 2011; Verschueren et al., Curr Protoc
Bioinformatics 2015):

* abundance: the prey's mean normalised intensity over the bait's replicate
  runs, scaled by the largest such mean so that it lies in 0..1;
* reproducibility: the normalised entropy of the prey's intensity across the
  bait's replicates, 1 for an even spread and 0 where one of several holds all; a
  bait with one run has nothing to compare and gets 1;
* specificity: the pair's mean relative to the sum of the prey's means over
  every bait (controls included), so a prey seen with one bait only scores 1;
  baits sharing a similar-bait label (``bait_sims``) are left out of each
  other's sum, so related baits do not penalise a shared true partner.

Intensities are divided by the prey's length (when known) and then by the
run's total, so runs of different depth compare.  Everything is computed from
the observed cells: absent cells are 0 and contribute nothing to any sum, and
the entropy decomposes as H = ln S - (sum x ln x) / S with S = sum x.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from interactome.functions import PLACEHOLDER_BAIT, strip_space
from interactome.sources.tables import materialize

# Weights of reproducibility, abundance and specificity in the combined score
# (the published weights trained on the HIV-host interaction screen).
REPRODUCIBILITY_WEIGHT = 0.30853
ABUNDANCE_WEIGHT = 0.00596
SPECIFICITY_WEIGHT = 0.68551


def interaction_scores(means: DataFrame, lengths: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every (bait, prey) with a detection in one of the bait's runs.

    ``labels`` is (run, bait, condition) with an optional bait_sims; runs
    still carrying the placeholder bait are left out.  Control runs count in
    every prey's specificity denominator but are not scored themselves.
    """
    sims = F.col("bait_sims") if "bait_sims" in labels.columns else F.col("bait")
    usable = labels.filter(F.col("bait") != PLACEHOLDER_BAIT).select(
        "run", "bait", "condition", F.coalesce(sims, F.col("bait")).alias("_sims")
    )
    sized = means.join(lengths, "prey", "left").select(
        "prey",
        "run",
        (F.col("quantity") / F.when(F.col("length") > 0, F.col("length")).otherwise(F.lit(1.0))).alias("x"),
    )
    totals = sized.groupBy("run").agg(F.sum("x").alias("_total"))
    norm = sized.join(totals, "run").select(
        "prey", "run", F.coalesce(F.try_divide(F.col("x"), F.col("_total")), F.lit(0.0)).alias("x")
    )
    n_runs = usable.groupBy("bait").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.coalesce(F.max(F.col("condition") == "control"), F.lit(False)).alias("is_control"),
        F.min("_sims").alias("_sims"),
    )
    per_pair = norm.join(usable.select("run", "bait"), "run").groupBy("bait", "prey").agg(
        F.sum("x").alias("_s"), F.coalesce(F.sum(F.when(F.col("x") > 0, F.col("x") * F.log("x"))), F.lit(0.0)).alias("_sxl"), F.count(F.lit(1)).alias("n_detected")
    )
    # Read by four branches below (totals, similar-bait totals, maximum, scores): written once.
    pairs = materialize(
        per_pair.join(n_runs, "bait").withColumn("_mean", F.col("_s") / F.col("n_runs")), "score_pairs"
    )
    entropy = F.log("_s") - F.try_divide("_sxl", "_s")
    measured = F.col("_s") > 0  # a pair found without any intensity has zero components
    reproducibility = F.when(~measured, 0.0).when(F.col("n_runs") > 1, F.greatest(F.lit(0.0), F.least(F.lit(1.0), entropy / F.log("n_runs")))).otherwise(
        F.lit(1.0)
    )
    prey_total = pairs.groupBy("prey").agg(F.sum("_mean").alias("_prey_total"))
    group_total = pairs.groupBy("prey", "_sims").agg(F.sum("_mean").alias("_group_total"))
    top = pairs.select(F.max("_mean")).scalar()
    denominator = F.col("_prey_total") - F.col("_group_total") + F.col("_mean")
    scored = pairs.join(prey_total, "prey").join(group_total, ["prey", "_sims"]).filter(~F.col("is_control")).select(
        "bait",
        "prey",
        "n_runs",
        "n_detected",
        F.when(measured, F.col("_mean") / top).otherwise(0.0).alias("abundance"),
        reproducibility.alias("reproducibility"),
        F.when(measured, F.col("_mean") / denominator).otherwise(0.0).alias("specificity"),
    )
    score = (
        F.lit(REPRODUCIBILITY_WEIGHT) * F.col("reproducibility")
        + F.lit(ABUNDANCE_WEIGHT) * F.col("abundance")
        + F.lit(SPECIFICITY_WEIGHT) * F.col("specificity")
    )
    return scored.withColumn("score", score)


def family_scores(means: DataFrame, lengths: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every detected (bait, prey) where baits can belong to families (a shared ``bait_sims`` label).

    Differs from :func:`interaction_scores` so that scores can be held against published cut-offs: the
    abundance is the plain mean, not scaled by the largest; one run gives no reproducibility; preys without a
    positive length take no part.  The specificity leaves out other baits that share any label with
    the bait.  Control baits count there but are not scored.  Returns bait, prey, the components and score.
    """
    usable = labels.filter(F.col("bait") != PLACEHOLDER_BAIT).select(
        "run", strip_space("bait").alias("bait"), strip_space("bait_sims").alias("family"), "condition"
    )
    sized = means.join(lengths.filter("length > 0"), "prey").select("prey", "run", (F.col("quantity") / F.col("length")).alias("x"))
    totals = sized.groupBy("run").agg(F.sum("x").alias("total"))
    values = sized.join(totals, "run").join(usable, "run").select(
        "bait", "prey", F.coalesce(F.try_divide("x", "total"), F.lit(0.0)).alias("x")
    )
    baits = usable.groupBy("bait").agg(
        F.count("*").alias("n_runs"), F.coalesce(F.bool_or(F.col("condition") == "control"), F.lit(False)).alias("is_control")
    )
    sums = values.groupBy("bait", "prey").agg(F.sum("x").alias("s"), F.sum(F.when(F.col("x") > 0, F.col("x") * F.log("x"))).alias("sxl"))
    pairs = materialize(sums.join(baits, "bait").withColumn("abundance", F.col("s") / F.col("n_runs")), "family_pairs")

    families = usable.select("bait", "family").distinct()
    related = families.join(families.toDF("other", "family"), "family").filter("bait <> other").select("bait", "other").distinct()
    relatives = pairs.select(F.col("bait").alias("other"), "prey", "abundance").join(related, "other")
    relatives = relatives.groupBy("bait", "prey").agg(F.sum("abundance").alias("relatives"))
    everyone = pairs.groupBy("prey").agg(F.sum("abundance").alias("everyone"))
    scored = pairs.filter(~F.col("is_control")).join(everyone, "prey").join(relatives, ["bait", "prey"], "left")
    entropy = (F.log("s") - F.col("sxl") / F.col("s")) / F.log("n_runs")
    even = F.when((F.col("s") > 0) & (F.col("n_runs") > 1), F.greatest(F.lit(0.0), F.least(F.lit(1.0), entropy))).otherwise(0.0)
    others = F.greatest(F.col("everyone") - F.coalesce("relatives", F.lit(0.0)), F.col("abundance"))
    parts = scored.select(
        "bait", "prey", "abundance", even.alias("reproducibility"), F.coalesce(F.try_divide("abundance", others), F.lit(0.0)).alias("specificity")
    )
    score = F.expr(f"{REPRODUCIBILITY_WEIGHT}D * reproducibility + {ABUNDANCE_WEIGHT}D * abundance + {SPECIFICITY_WEIGHT}D * specificity")
    return parts.withColumn("score", score)
