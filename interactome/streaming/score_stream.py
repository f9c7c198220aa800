"""Significant pairs and exclusive intersections kept current as scorer results land.

* Hit pairs: a deduplicating stream (state: the pairs seen) appends each new
  significant (bait, prey) once to a Parquet table through the exactly-once
  file sink.  A pair never leaves the table, even if a later row scores lower.
* Intersections: the state holds each prey's set of significant baits; after
  every trigger the complete prey-to-baits table is regrouped into exclusive
  combination counts and the counts table is rewritten, so a prey that gains
  a bait moves from one combination to another.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from interactome.operators.overlap import DEFAULT_THRESHOLD
from interactome.sources.tsv import ANY_AGE, score_columns, text_schema, text_stream_options

# Columns of a scorer result file in the order the scorer writes them.
RESULT_COLUMNS = ("Bait", "Prey", "PreyGene", "Abundance", "Reproducibility", "Specificity", "Score")


def score_stream(
    spark: SparkSession, landing: str, columns: Sequence[str] = RESULT_COLUMNS, files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming rows of the scorer result files landing in ``landing`` (all new files per trigger by default)."""
    reader = spark.readStream.schema(text_schema(columns)).options(**text_stream_options(), maxFileAge=ANY_AGE)
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return score_columns(reader.csv(landing))


def _hits(scores: DataFrame, threshold: float) -> DataFrame:
    keep = F.col("score").isNotNull() & (F.col("score") >= F.lit(threshold)) & F.col("bait").isNotNull()
    return scores.filter(keep & F.col("prey").isNotNull()).select("bait", "prey")


def _trigger(available_now: bool) -> dict:
    return {"availableNow": True} if available_now else {"processingTime": "10 seconds"}


def start_hit_pairs(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    threshold: float = DEFAULT_THRESHOLD,
    available_now: bool = True,
) -> StreamingQuery:
    """Append every new significant pair once to the Parquet table ``target``."""
    pairs = _hits(score_stream(spark, landing), threshold).dropDuplicates(["bait", "prey"])
    return (
        pairs.writeStream.outputMode("append")
        .format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(**_trigger(available_now))
        .start(target)
    )


def _write_counts(batch: DataFrame, batch_id: int, target: str) -> None:
    combos = batch.select(F.array_sort("baits").alias("baits"))
    counts = combos.groupBy("baits").agg(F.count(F.lit(1)).alias("size")).select(
        F.array_join("baits", "&").alias("sets"), F.size("baits").cast("int").alias("degree"), "size"
    )
    counts.write.mode("overwrite").parquet(target)


def start_exclusive_intersections(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    threshold: float = DEFAULT_THRESHOLD,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the exclusive intersection counts of all baits current in ``target``."""
    per_prey = _hits(score_stream(spark, landing), threshold).groupBy("prey").agg(F.collect_set("bait").alias("baits"))
    return (
        per_prey.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, i: _write_counts(df, i, target))
        .trigger(**_trigger(available_now))
        .start()
    )
