"""Compare the vocabularies of a corpus' sources.

Terms are counted by sorting pointers: every term's start in a shard of text is a pointer, the pointers are sorted
by the letters they point at, eight at a time, and equal neighbours are the same term.  As the shard's documents are
laid out by source, each run of equal terms gives its occurrences and its documents for every source at once.  The
counts of all shards are then added up by Spark.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from interactome.llm.words import slices, text_bytes, word_spans
from interactome.sources.tables import materialize

SHARD_BYTES = 8 << 20
MIN_DOCUMENTS = 30
TOP_TERMS = 50
# Probabilities are whole billionths, with this many occurrences added to every term.
PARTS = 1_000_000_000
ADDED = 5

# A term is a run of letters: A-Z, a-z and all characters beyond ASCII.
_is_letter = np.zeros(256, bool)
_is_letter[128:] = _is_letter[65:91] = _is_letter[97:123] = True
_lower = np.arange(256, dtype=np.uint8)
_lower[65:91] += 32


def _letters_at(raw: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The next eight bytes of each term as a number that sorts like them; zeros follow the term's end.

    ``raw`` must go on for eight bytes after the last start.
    """
    eight = np.ndarray((len(raw) - 7,), ">u8", raw, strides=(1,))[starts].astype(np.uint64)
    unused = (8 - np.clip(lengths, 0, 8)).astype(np.uint64) * np.uint64(8)
    return np.where(lengths > 0, eight >> unused % np.uint64(64) << unused % np.uint64(64), np.uint64(0))


def sort_terms(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pointers in the order of their terms, and whether each is the first of its term.  Equal terms keep their order.

    A multikey quicksort: one sort by the first eight bytes; then only terms that tie and go on are sorted by the next eight.
    """
    raw = np.concatenate([raw, np.zeros(8, np.uint8)])
    lengths = ends - starts
    key = _letters_at(raw, starts, lengths)
    order = np.argsort(key, kind="stable")
    key = key[order]
    first = np.ones(len(order), bool)
    first[1:] = key[1:] != key[:-1]
    depth = 8
    tied = np.arange(len(order))
    while len(tied):
        # Go on with whole runs of equal terms, where one of them at least is longer.
        run = np.cumsum(first[tied]) - 1
        longer = np.bincount(run, lengths[order[tied]] > depth)[run] > 0
        tied, run = tied[longer & (np.bincount(run)[run] > 1)], run[longer & (np.bincount(run)[run] > 1)]
        at = order[tied]
        key = _letters_at(raw, np.minimum(starts[at] + depth, len(raw) - 8), lengths[at] - depth)
        inner = np.lexsort((key, run))
        order[tied], key = at[inner], key[inner]
        first[tied[1:]] |= key[1:] != key[:-1]
        depth += 8
    return order, first


def _shard_counts(shard: pa.RecordBatch) -> pa.RecordBatch:
    """Occurrences and documents of every term of a shard, by language and source."""
    shard = shard.take(pc.sort_indices(shard, [("lang", "ascending"), ("source", "ascending")]))
    raw, bounds = text_bytes(shard["text"])
    raw = _lower[raw]
    starts, ends, counts = word_spans(raw, bounds, _is_letter)
    order, term = sort_terms(raw, starts, ends)
    document = np.repeat(np.arange(len(shard)), np.diff(counts))[order]
    same_source = np.ones(len(shard), bool)
    for name in ("lang", "source"):
        value = shard[name].dictionary_encode().indices.to_numpy()
        same_source[1:] &= value[1:] == value[:-1]
    group = np.cumsum(~same_source)[document]
    heads = term.copy()
    heads[1:] |= group[1:] != group[:-1]
    new_document = heads.copy()
    new_document[1:] |= document[1:] != document[:-1]
    at = np.flatnonzero(heads)
    n = np.diff(np.append(at, len(order)))
    n_docs = np.add.reduceat(new_document.astype(np.int64), at) if len(at) else n
    begin, size = starts[order[at]], (ends - starts)[order[at]]
    offsets = np.concatenate([[0], np.cumsum(size)])
    letters = raw[np.arange(offsets[-1]) + np.repeat(begin - offsets[:-1], size)]
    terms = pa.Array.from_buffers(pa.string(), len(at), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(letters)])
    rows = pa.array(document[at])
    return pa.RecordBatch.from_arrays(
        [shard["lang"].take(rows), shard["source"].take(rows), terms, pa.array(n_docs), pa.array(n)], ["lang", "source", "term", "n_docs", "n"]
    )


def term_counts(documents: DataFrame) -> DataFrame:
    """Each term's documents and occurrences by lang and source: lang, source, term, n_docs, n.  Nulls count as ''."""
    text = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_shard_counts, slices(batches, "text", SHARD_BYTES))

    counted = text.mapInArrow(count, "lang string, source string, term string, n_docs long, n long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n_docs").alias("n_docs"), F.sum("n").alias("n"))


def _billionths(n: Column, total: Column, terms: Column) -> Column:
    """A term's smoothed probability in whole billionths, rounded down, and one more.  Exact for any count."""
    part = F.lit(PARTS).cast("decimal(10,0)") * (n + ADDED).cast("decimal(20,0)")
    return F.call_function("div", part, (total + ADDED * terms).cast("decimal(20,0)")) + 1


def _differences(vectors: DataFrame) -> DataFrame:
    """Sum over all terms of the absolute difference between every two sources of a language: lang, a, b, value.

    A row of ``vectors`` is a term: ``absent``, the value of each of the language's sources if it lacks the term, and
    ``present``, (place, value) of those that have it.
    """

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang in batch["lang"].unique().to_pylist():
                rows = batch.filter(pc.equal(batch["lang"], lang))
                sources = len(rows["absent"][0])
                step = max(1, (1 << 20) // sources)
                total = sums.setdefault(lang, np.zeros((sources, sources), np.int64))
                for at in range(0, len(rows), step):
                    piece = rows.slice(at, step)
                    values = piece["absent"].flatten().to_numpy().reshape(len(piece), sources).copy()
                    present = piece["present"].flatten()
                    term = np.repeat(np.arange(len(piece)), pc.list_value_length(piece["present"]).to_numpy())
                    values[term, present.field("place").to_numpy()] = present.field("value").to_numpy()
                    for source in range(sources):
                        total[source] += np.abs(values - values[:, source : source + 1]).sum(0)
        for lang, total in sums.items():
            for a, row in enumerate(total):
                size = len(row)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * size, pa.string()), pa.array(np.full(size, a, np.int32)), pa.array(np.arange(size, dtype=np.int32)), pa.array(row)],
                    ["lang", "a", "b", "value"],
                )

    parts = vectors.select("lang", "absent", "present").mapInArrow(add_up, "lang string, a int, b int, value long")
    return parts.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))


def compare_sources(documents: DataFrame, min_documents: int = MIN_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """How far each source's vocabulary is from the other sources of its language, and its most typical terms.

    Works on the columns text, lang and source, nulls counting as ''.  A language's terms are those in at least
    ``min_documents`` of its documents.  Part ``pair`` lists every other source with the summed difference of all terms'
    probabilities; part ``term`` lists up to ``top`` terms that the source uses more than its language does, with the
    difference.  Both rank from 1 by falling value, ties by item.  A repeated row counts again.  A source without terms is
    compared like the others; without any term all differences are 0.  An empty table gives no rows.

    The result has a row for every two sources of a language, so it suits corpora whose sources are collections, not hosts.
    """
    counts = materialize(term_counts(documents), "term-counts")
    kept = counts.groupBy("lang", "term").agg(F.sum("n_docs").alias("n_docs"), F.sum("n").alias("lang_count")).where(F.col("n_docs") >= min_documents)
    used = materialize(counts.drop("n_docs").join(kept.drop("n_docs"), ["lang", "term"]), "terms")
    langs = used.groupBy("lang", "term").agg(F.first("lang_count").alias("n")).groupBy("lang").agg(F.count("*").alias("n_terms"), F.sum("n").alias("lang_total"))
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("source_total"))
    named = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
    place = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    sources = named.join(totals, ["lang", "source"], "left").join(langs, "lang", "left").fillna(0).withColumn("place", place)
    sources = materialize(sources, "sources")

    of_source = _billionths(F.col("n"), F.col("source_total"), F.col("n_terms"))
    of_lang = _billionths(F.col("lang_count"), F.col("lang_total"), F.col("n_terms"))
    shares = used.join(sources, ["lang", "source"]).select("lang", "source", "term", "place", of_source.alias("value"), of_lang.alias("lang_value"))
    typical = shares.where("value > lang_value").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("value") - F.col("lang_value")).alias("value"))

    absent = F.transform(F.sort_array(F.collect_list(F.struct("place", "source_total", "n_terms"))), lambda s: _billionths(F.lit(0), s["source_total"], s["n_terms"]))
    vectors = shares.groupBy("lang", "term").agg(F.collect_list(F.struct("place", "value")).alias("present"))
    differences = _differences(vectors.join(sources.where("n_terms > 0").groupBy("lang").agg(absent.alias("absent")), "lang"))
    a, b = (sources.select("lang", F.col("place").alias(x), F.col("source").alias(name)) for x, name in (("a", "source"), ("b", "item")))
    pairs = a.join(b, "lang").where("a <> b").join(differences, ["lang", "a", "b"], "left")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    return pairs.select("*", rank).unionByName(typical.select("*", rank).where(F.col("rank") <= top))
