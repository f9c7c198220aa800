"""From raw documents to a training mix, in five stages.

Each stage takes (spark, docs, tables_dir) and returns the documents it keeps with the columns
it got.  ``run`` writes every stage's result as a Parquet table and reads it back for the next one, so a lost
executor costs at most a part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from interactome.llm import decontamination, language_id, mixing, pii
from interactome.llm.annotate import rows
from interactome.llm.ngram_join import ngram_components
from interactome.sources.tables import load_table, materialize


def identify_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without any letter, null texts included, and write the language found into ``lang``.

    The context trees learn from the documents that have a label.  If none has one, there is nothing to judge by, and
    every document with a letter stays as it is.
    """
    model = language_id.train(docs)
    if not model[0]:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_id.identify(docs, model)
    kept = found.where(F.col("found.lang") != language_id.UNDETERMINED)
    return kept.select(*[F.col("found.lang" if c == "lang" else f"row.`{c}`").alias(c) for c in docs.columns])


def join_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group linked by a similarity of 80% or more in five-word shingles.

    The one with the least id stays, and one without an id only if no other has one.  Rows count one by one, so of equal
    rows one stays, and rows that share an id are judged by their own texts.  Null and empty texts are linked with nothing
    and stay.
    """
    numbered = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.monotonically_increasing_id().alias("number"))
    numbered = materialize(numbered, "numbered")
    found = materialize(ngram_components(numbered.select("number", "row.text"), "number", percent=80, size=5), "components")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "number")
    firsts = found.join(numbered.select("number", "row.doc_id"), "number").groupBy("component_id").agg(F.min(order)["number"].alias("first"), F.count("*").alias("n"))
    dropped = found.join(firsts.where("n > 1"), "component_id").where("number <> first").select("number")
    return numbered.join(dropped, "number", "left_anti").select("row.*")


def remove_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that repeat ten or more consecutive words of a benchmark item."""
    found = decontamination.find_passages(docs, load_table(spark, tables_dir, "benchmark"))
    return rows(found.where(F.size("found.hits") == 0))


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put the kind of data in the place of every e-mail address, IP address, card and phone number."""
    accepted = pii.train(pii.candidates(docs, keep=["doc_id"]))
    text = pii.redacted(F.col("row.text"), pii.personal_spans(accepted))
    clean = {"text": text, "n_chars": F.length(text).cast("long")}
    return pii.candidates(docs).select(*[clean.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat each source's documents so that the sources come to their target weights."""
    return mixing.mix_documents(docs)


STAGES = [
    ("language ID", identify_languages),
    ("n-gram Jaccard join", join_similar),
    ("benchmark decontamination", remove_benchmarks),
    ("personal data", redact_personal_data),
    ("source mixture", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = load_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
