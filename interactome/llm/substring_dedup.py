"""Passages that repeat across documents, found by shared runs of words and MinHash bands.

A passage is a run of 50 words.  Equal passages form a class, wherever they start, so every repeated
stretch of 50 words or more is found in full, also in mid-sentence and over line breaks.  Passages that start with
a line, a sentence or a landmark (a shared run of words chosen by content) also get MinHash bands; where bands of
different documents collide, passages are compared exactly, and linked ones join their classes.  Every document but
the first of a class should lose its passage.

Two equal or similar passages have a run of words in common, so only passages with runs that another
document shares are stored at all.  Runs are sampled by content: of each ``SPAN`` in a row the one with the least
number, which is the same one wherever those words stand.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from interactome.llm.blocks import open_blocks, split_groups, texts_of
from interactome.llm.components import connected_components
from interactome.llm.words import distinct_sets, lists, mix, shingle_numbers, slices, text_bytes, word_numbers, word_spans
from interactome.sources.tables import discard, materialize

WORDS = 50
SHINGLE = 5
#: MinHash values in a band.
ROWS = 3
#: Words in a run, and runs of which one is sampled.  At 80% similarity, two passages differ in one place at most
#: and share 20 words in a row; these need 19.
RUN = 8
SPAN = 12
# Sizes of parts of a passage repeat and pack well; their places in the text would not.
_PASSAGES = "id long, start int, size int, head int, tail int, passage long, bands array<long>"
_STRETCHES = "id long, passages array<struct<start: int, end: int, first_id: long>>"


def bands_for(percent: int, recall: float = 0.99) -> int:
    """The fewest bands that let a pair of the given similarity collide with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - (percent / 100) ** ROWS))


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive numbers."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - (width - span)], values[width - span :]) if width > span else values


def _sampled(words: np.ndarray) -> np.ndarray:
    """The least run of each ``SPAN`` in a row."""
    return _least(shingle_numbers(words, np.array([0, len(words)]), RUN)[0], SPAN)


def _landmarks(words: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """For each word, whether a shared run starts there that is the least among the ``SPAN`` runs around it.

    Landmarks are at least seven words apart, so passages that start with two of them differ too much to be linked.
    """
    runs = shingle_numbers(words, np.array([0, len(words)]), RUN)[0]
    beyond = np.full(SPAN // 2, ~np.uint64(0))
    least = _least(np.concatenate([beyond, runs, beyond]), SPAN + 1)
    return np.append((least == runs) & np.isin(runs, shared), np.zeros(RUN - 1, bool))


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's sampled runs."""
    for piece in slices(batches, "text"):
        words, counts = word_numbers(piece["text"])
        if len(words) < WORDS:
            continue
        runs = _sampled(words)
        inside = np.arange(len(runs)) + RUN + SPAN - 1 <= np.repeat(counts[1:], np.diff(counts))[: len(runs)]
        new = inside.copy()
        new[1:] &= (runs[1:] != runs[:-1]) | ~inside[:-1]
        bounds = np.concatenate([[0], np.cumsum(new)])[np.minimum(counts, len(runs))]
        yield pa.RecordBatch.from_arrays([piece["id"], lists(*distinct_sets(runs[new], bounds))], ["id", "runs"])


def _passages(bands: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    width = WORDS - SHINGLE + 1
    samples = WORDS - RUN - SPAN + 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "text"):
            raw, bounds = text_bytes(piece["text"])
            starts, ends, counts = word_spans(raw, bounds)
            if len(starts) < WORDS:
                continue
            words, _ = word_numbers(piece["text"])
            lines = np.cumsum(raw == 10)[starts]
            heads = counts[:-1][counts[:-1] < counts[1:]]
            opens = np.concatenate([[True], lines[1:] != lines[:-1]])
            opens[heads] = True
            after_stop = np.concatenate([[False], np.isin(raw[ends[:-1] - 1], (33, 46, 63))])
            text_end = np.repeat(counts[1:], np.diff(counts))
            fits = np.arange(len(starts)) + WORDS <= text_end
            held = piece["runs"].flatten().to_numpy().view(np.uint64)
            common = np.concatenate([[0], np.cumsum(np.isin(_sampled(words), held))])
            shared = np.zeros(len(starts), np.int64)
            shared[: len(common) - samples] = common[samples:] - common[:-samples]
            # All runs of a repeated passage are shared, and at least one of a similar passage.
            kinds = np.stack([opens | after_stop, _landmarks(words, held)], axis=1)
            similar = fits & (shared > 0) & kinds.any(axis=1)
            chosen = np.flatnonzero(similar | (fits & (shared == samples)))
            banded = similar[chosen]
            if not len(chosen):
                continue
            shingles, _ = shingle_numbers(words, np.array([0, len(words)]), SHINGLE)
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles))])
            # Only words inside these passages get MinHash values.
            starts_banded = chosen[banded]
            inside = np.zeros(len(shingles) + 1, np.int64)
            inside[starts_banded] += 1
            inside[starts_banded + width] -= 1
            inside = np.cumsum(inside[:-1]) > 0
            within, at = shingles[inside], (np.cumsum(inside) - 1)[starts_banded]
            keys = np.empty((len(at), bands), np.uint64)
            for band in range(bands if len(at) else 0):
                key = np.full(len(keys), band, np.uint64)
                for row in range(ROWS):
                    key = mix(key * np.uint64(31) + _least(mix(within + np.uint64(band * ROWS + row + 1)), width)[at])
                keys[:, band] = key
            # Each kind of start has bands of its own: a line and a landmark a few words apart would link a text with itself.
            kinds = kinds[chosen] & banded[:, None]
            keys = np.stack([keys, mix(keys + np.uint64(1))], axis=1)[kinds[banded]]
            points = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
            text = np.searchsorted(counts, chosen, side="right") - 1
            base, last = points[bounds[text]], ends[chosen + WORDS - 1]
            yield pa.RecordBatch.from_arrays(
                [
                    piece["id"].take(pa.array(text)),
                    pa.array((points[starts[chosen]] - base).astype(np.int32)),
                    pa.array((points[last] - points[starts[chosen]]).astype(np.int32)),
                    pa.array((points[starts[chosen + SHINGLE]] - points[starts[chosen]]).astype(np.int32)),
                    pa.array((points[last] - points[ends[chosen + WORDS - 1 - SHINGLE]]).astype(np.int32)),
                    pa.array((sums[chosen + width] - sums[chosen]).view(np.int64)),
                    lists(keys.ravel(), np.concatenate([[0], np.cumsum(kinds.sum(axis=1))]) * bands),
                ],
                ["id", "start", "size", "head", "tail", "passage", "bands"],
            )

    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts of the passages at each document's ``places``."""
    for piece in slices(batches, "text"):
        raw, bounds = text_bytes(piece["text"])
        points = np.append(np.flatnonzero((raw & 0xC0) != 0x80), len(raw))
        edges = np.searchsorted(points, bounds)
        text = np.repeat(np.arange(len(piece)), piece["places"].value_lengths().to_numpy())
        places = piece["places"].flatten()
        start = edges[text] + places.field("start").to_numpy()
        low, high = (points[np.minimum(at, edges[text + 1])].tolist() for at in (start, start + places.field("size").to_numpy()))
        held = raw.tobytes()
        cut = pa.array([held[a:b] for a, b in zip(low, high)], pa.binary()).view(pa.string())
        yield pa.RecordBatch.from_arrays([places.field("passage"), cut], ["id", "text"])


def _merged(group: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The unions of overlapping ranges in each group, in order; groups are numbered from 0."""
    order = np.lexsort((start, group))
    group, start = group[order], start[order]
    reach = np.maximum.accumulate((group << 32) + end[order])
    new = np.ones(len(group), bool)
    new[1:] = (group[1:] << 32) + start[1:] >= reach[:-1]
    heads = np.flatnonzero(new)
    return group[heads], start[heads], reach[np.append(heads[1:], len(group)) - 1] & 0xFFFFFFFF if len(heads) else start[heads]


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join each document's overlapping passages that repeat the same first document.

    A passage that is only similar to others can begin or end with a few words of its own.  If an equal
    passage covers the rest, it is cut to what is equal.
    """
    for batch in batches:
        found = batch["found"].flatten()
        start, size, head, tail, first = (found.field(k).to_numpy().astype(np.int64) for k in range(5))
        end, core_start, core_end = start + size, start + head, start + size - tail
        equal = found.field(5).to_numpy(zero_copy_only=False)
        text = np.repeat(np.arange(len(batch)), batch["found"].value_lengths().to_numpy())
        owner, low, high = _merged(text[equal], start[equal], end[equal])
        if len(owner):
            at = np.maximum(np.searchsorted((owner << 32) + low, (text << 32) + core_start, side="right") - 1, 0)
            cut = ~equal & (owner[at] == text) & (low[at] <= core_start) & (core_end <= high[at])
            start, end = np.where(cut, np.maximum(start, low[at]), start), np.where(cut, np.minimum(end, high[at]), end)
        pairs, group = np.unique(np.stack([text, first]), axis=1, return_inverse=True)
        group, start, end = _merged(group.ravel(), start, end)
        text, first = pairs[:, group]
        order = np.lexsort((first, end, start, text))
        fields = [pa.array(start[order].astype(np.int32)), pa.array(end[order].astype(np.int32)), pa.array(first[order])]
        bounds = pa.array(np.searchsorted(text, np.arange(len(batch) + 1)).astype(np.int32))
        passages = pa.ListArray.from_arrays(bounds, pa.StructArray.from_arrays(fields, ["start", "end", "first_id"]))
        yield pa.RecordBatch.from_arrays([batch["id"], passages], ["id", "passages"])


def repeated_passages(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", percent: int = 80) -> DataFrame:
    """Documents that share a passage with another one, and where.

    Passages are linked when their sets of five-word shingles have a Jaccard similarity of ``percent`` or more.
    Returns, for documents with such passages only: the id, n_passages, n_removed and passages, an array of
    (start, end, first_id): characters in the text and the least id of all documents with a passage of the
    class.  Where that is the document itself the passage stays; elsewhere it is a removal.  Overlapping
    passages with the same first_id are joined to one; others can overlap.  Null, empty and short texts have none, and rows without an id are left out.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text")).where("id IS NOT NULL")
    sampled = materialize(texts.mapInArrow(_runs, "id long, runs array<long>"), "runs")
    runs = sampled.select("id", F.explode("runs").alias("run"))
    common = runs.groupBy("run").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low <> high")
    common = materialize(common.select("run"), "common")
    held = materialize(runs.join(common, "run").groupBy("id").agg(F.collect_list("run").alias("runs")), "held")
    discard(sampled, common)
    passages = texts_of(texts, held).join(held, "id").mapInArrow(_passages(bands_for(percent)), _PASSAGES)
    found = materialize(passages, "found")
    discard(held)
    banded = found.where(F.size("bands") > 0).groupBy("passage")
    banded = materialize(banded.agg(F.min(F.struct("id", "start", "size")).alias("at"), F.max_by("bands", F.size("bands")).alias("bands")), "banded")
    # Bands take much of the table, and only the steps up to the comparison need them.
    passages = materialize(found.drop("bands"), "passages")
    discard(found)

    # Passages of one document that overlap also collide; only keys of several documents matter.
    keys = banded.select("passage", F.col("at.id").alias("first"), F.explode("bands").alias("key"))
    ends = (F.min("first").alias("low"), F.max("first").alias("high"))
    shared = keys.groupBy("key").agg(*ends, F.count("*").alias("n"), F.bit_xor(F.xxhash64("passage")).alias("print")).where("low <> high")
    # Similar passages collide in several bands; the same passages need to be compared once.
    shared = materialize(shared.groupBy("n", "print").agg(F.min("key").alias("key")), "collisions")
    members = keys.select(F.col("passage").alias("id"), F.lit(WORDS).alias("n"), "key")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    totals = shared.select("key", F.col("n").alias("texts"), (F.col("n") * WORDS).alias("shingles"))
    blocks = split_groups(members, totals).withColumn("other", other)
    blocks = blocks.select(F.xxhash64("key", F.least("part", "other"), F.greatest("part", "other")).alias("block"), "id")
    blocks = materialize(blocks, "blocks")
    located = banded.join(blocks.select(F.col("id").alias("passage")).distinct(), "passage").select("passage", "at.*")
    located = materialize(located, "located")
    discard(banded, shared)
    places = located.groupBy("id").agg(F.collect_list(F.struct("passage", "start", "size")).alias("places"))
    cut = texts_of(texts, located).join(places, "id").mapInArrow(_cut, "id long, text string")
    cut = materialize(cut, "cut")  # whole texts are shuffled to cut them, which is over before passages are
    discard(located)
    classes = connected_components(open_blocks(blocks, cut, percent, SHINGLE))
    discard(blocks, cut)

    ends = passages.groupBy("passage").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    known = ends.join(classes.withColumnRenamed("node", "passage"), "passage", "left").where("first <> last OR component IS NOT NULL")
    linked = materialize(known.select("passage", "component", "first", "last"), "repeats")
    similar = linked.where("component IS NOT NULL")
    across = similar.groupBy("component").agg(F.min("first").alias("first_id"), F.max("last").alias("last_id")).where("first_id <> last_id")
    similar = similar.join(across, "component").select("passage", "first_id", F.expr("first <> last").alias("equal"))
    known = linked.where("component IS NULL").select("passage", F.col("first").alias("first_id"), F.lit(True).alias("equal")).union(similar)
    place = ("start", "size", "head", "tail", "first_id", "equal")
    # Passages have random numbers; one half after the other needs half the disk for its shuffle.
    halves = [passages.where(half).join(known.where(half), "passage") for half in ("passage < 0", "passage >= 0")]
    low, high = (materialize(half.select("id", *place), "places") for half in halves)
    discard(passages, linked)
    stretches = low.union(high).groupBy("id").agg(F.collect_list(F.struct(*place)).alias("found")).mapInArrow(_stretches, _STRETCHES)
    removed = F.filter("passages", lambda p: p["first_id"] != F.col("id"))
    return stretches.select(
        F.col("id").alias(id_column), F.size("passages").cast("long").alias("n_passages"), F.size(removed).cast("long").alias("n_removed"), "passages"
    )
