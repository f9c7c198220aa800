"""Ready-to-run jobs on text tables (``documents``, ``pages``, ``benchmark``).

Each function takes a SparkSession and the folder with the Parquet tables, runs one operator
with production settings over the whole table and returns its result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from interactome.llm import html_text, language_id, language_model, mixing, packing, pii, quality_rules, url_filter
from interactome.llm.annotate import rows
from interactome.llm.decontamination import find_passages
from interactome.llm.ngram_join import ngram_components
from interactome.llm.periodic_runs import find_runs
from interactome.llm.source_audit import compare_sources
from interactome.llm.substring_dedup import repeated_passages
from interactome.sources.tables import load_table, materialize

URL_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each page's host, path, fitting rule and verdict."""
    return url_filter.judge_urls(load_table(spark, tables_dir, "pages"), URL_RULES)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's counts, whether it is too short or repetitive, and whether it is kept."""
    counts = quality_rules.measured(load_table(spark, tables_dir, "documents"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return counts.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & quality_rules.passes())


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix takes, with its source's size and target."""
    documents = load_table(spark, tables_dir, "documents")
    sized = materialize(documents.select(F.col("doc_id").alias("id"), "source", mixing.word_count("text").alias("size")), "sizes")
    mixed = mixing.repetitions(sized, mixing.mixing_plan(sized))
    return mixed.select(F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's number of three-word shingles and its component at 90% similarity."""
    return ngram_components(load_table(spark, tables_dir, "documents"))


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document repeat ten words of a benchmark item, and which items."""
    found = find_passages(load_table(spark, tables_dir, "documents"), load_table(spark, tables_dir, "benchmark"), keep=["doc_id"])
    hits = F.size("found.hits").cast("long")
    return rows(
        found,
        F.col("found.n_words").alias("n_words"),
        hits.alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        (hits > 0).alias("contaminated"),
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's language, learned from three quarters of the labelled documents."""
    documents = load_table(spark, tables_dir, "documents")
    held_out = language_id.fold("doc_id", 4) == 2
    model = language_id.train(documents.where(~held_out))
    found = language_id.identify(documents, model, keep=["doc_id"])
    return rows(found, F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and positions of the personal data in each document."""
    found = materialize(pii.candidates(load_table(spark, tables_dir, "documents"), keep=["doc_id"]), "spans")
    strict = F.filter("found.spans", lambda s: s["strict"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return rows(
        found,
        *(F.size(F.filter(strict, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in pii.KINDS),
        F.sha2(listed(strict), 256).alias("base_sha256"),
        listed(pii.personal_spans(pii.train(found))).alias("spans"),
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each web page."""
    found = html_text.extract_text(load_table(spark, tables_dir, "pages"), keep=["page_id", "url"])
    return rows(found, F.col("found.text").alias("text"), F.length("found.text").cast("long").alias("n_chars"))


def text_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's probability, learned from four fifths of the documents."""
    held_out = language_id.fold("doc_id", 5) == 1
    scored = language_model.score_documents(load_table(spark, tables_dir, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def shared_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with passages of fifty words that other documents repeat."""
    return repeated_passages(load_table(spark, tables_dir, "documents"))


def source_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each source's distance from the others of its language and its most typical terms."""
    return compare_sources(load_table(spark, tables_dir, "documents"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1,024 tokens."""
    packed = packing.pack_documents(load_table(spark, tables_dir, "documents"))
    piece = [F.col(f"piece.{c}").cast("long").alias(c) for c in ("start", "length", "ids_crc32", "doc_tokens")]
    return packed.select("row.doc_id", *piece, "sequence_id", "offset")


def repetition_report(documents: DataFrame) -> DataFrame:
    """Per document, its runs of repeated words, the most repetitive one, and hashes of all runs and of the text without them.

    The most repetitive run has the greatest ratio of length to period, compared exactly; the first of equal ones counts.
    """
    found = find_runs(documents, keep=["doc_id"])
    runs = F.col("found.runs")
    best = F.reduce(
        F.slice(runs, 2, F.greatest(F.size(runs) - 1, F.lit(0))),
        F.get(runs, F.lit(0)),
        lambda a, b: F.when(b["length"] * a["period"] > a["length"] * b["period"], b).otherwise(a),
    )
    lines = F.transform(runs, lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    named = found.select("row.doc_id", F.size(runs).cast("long").alias("n_runs"), best.alias("best"), F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), "found.collapsed_sha256")
    milli = F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli")
    return named.select("doc_id", "n_runs", "best.start", "best.length", "best.period", milli, "runs_sha256", "collapsed_sha256")
