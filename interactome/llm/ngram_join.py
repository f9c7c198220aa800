"""Exact similarity join of documents on word n-grams, through a token-group matrix.

Similar documents are put into groups, and for each group the union of its members'
rarest shingles is stored.  Two documents of the wanted similarity must have several
of those shingles in common, so the overlap of two unions bounds what their members
can share; only groups that reach the bound are opened and compared exactly.  How
documents are grouped, and which shingles count as frequent, changes the work but
never the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from interactome.llm.blocks import open_blocks, split_groups, texts_of
from interactome.llm.components import connected_components
from interactome.llm.frequent import most_frequent
from interactome.llm.words import lists, mix, shingle_sets, slices
from interactome.sources.tables import materialize

#: Shared shingles that open a pair of groups.
BOUND = 3
#: Frequent shingles that are ranked last, at most; any number gives the same links.
MAX_FREQUENT = 1 << 18
_COUNTED = 1 << 21
_KEYS = 4

_SKETCH = "id long, n long, print_a long, print_b long, rare array<long>, keys array<long>"


def _frequent(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Shingles that several texts of a task share, with the number of those texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def counted() -> pa.RecordBatch:
            values, n = np.unique(np.concatenate(held), return_counts=True)
            held.clear()
            often = n >= 4
            return pa.RecordBatch.from_arrays(
                [pa.array(values[often].view(np.int64)), pa.array(n[often].astype(np.int64))], ["shingle", "n"]
            )

        for piece in slices(batches, "text"):
            held.append(shingle_sets(piece["text"], size)[0])
            if sum(map(len, held)) > _COUNTED:
                yield counted()
        if held:
            yield counted()

    return run


def frequent_shingles(texts: DataFrame, size: int) -> np.ndarray:
    """The most frequent shingles of all texts, rising, ``MAX_FREQUENT`` at most."""
    counts = texts.select("text").mapInArrow(_frequent(size), "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    found = most_frequent(materialize(counts, "frequent"), MAX_FREQUENT)["shingle"].to_numpy()
    return np.sort(found.astype(np.int64).view(np.uint64))


def _sketched(size: int, percent: int, frequent) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often = frequent.value
        for piece in slices(batches, "text"):
            values, bounds = shingle_sets(piece["text"], size)
            n = np.diff(bounds)
            full = bounds[:-1][n > 0]
            prints = np.zeros((2, len(n)), np.uint64)
            keys = np.zeros((len(n), _KEYS), np.uint64)
            if len(full):
                prints[0, n > 0] = np.add.reduceat(mix(values), full)
                prints[1, n > 0] = np.add.reduceat(mix(values ^ np.uint64(0x5851F42D4C957F2D)), full)
                for k in range(_KEYS):
                    keys[n > 0, k] = np.minimum.reduceat(mix(values + np.uint64(k + 1)), full)
            at = np.minimum(np.searchsorted(often, values), max(len(often) - 1, 0))
            rank = values >> np.uint64(1)
            if len(often):
                rank |= (often[at] == values).astype(np.uint64) << np.uint64(63)
            # A text can only be linked with a different one if one shingle less is still enough.
            least = -(-percent * n // 100)
            rare = np.where(100 * n >= percent * (n + 1), np.minimum(n - least + BOUND, n), 0)
            picked = np.zeros(len(values), bool)
            for a, b, k in zip(bounds[:-1].tolist(), bounds[1:].tolist(), rare.tolist()):
                if k:
                    picked[a + np.argpartition(rank[a:b], k - 1)[:k]] = True
            yield pa.RecordBatch.from_arrays(
                [
                    piece["id"],
                    pa.array(n.astype(np.int64)),
                    pa.array(prints[0].view(np.int64)),
                    pa.array(prints[1].view(np.int64)),
                    lists(values[picked], np.concatenate([[0], np.cumsum(rare)])),
                    lists(keys.ravel(), np.arange(len(n) + 1) * _KEYS),
                ],
                ["id", "n", "print_a", "print_b", "rare", "keys"],
            )

    return run


def _groups(distinct: DataFrame) -> DataFrame:
    """Put each text with those that share its most common sampled shingle: (id, n, grp)."""
    keys = distinct.select("id", "n", F.explode("keys").alias("key"))
    popular = keys.groupBy("key").agg(F.count("*").alias("texts")).where("texts > 1")
    chosen = keys.join(popular, "key").groupBy("id").agg(F.max(F.struct("texts", "key"))["key"].alias("key"))
    own = distinct.select("id", "n").join(chosen, "id", "left")
    own = split_groups(own.select("id", "n", F.coalesce("key", F.xxhash64("id")).alias("key")))
    return own.select("id", "n", F.xxhash64("key", "part").alias("grp"))


def ngram_components(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", percent: int = 90, size: int = 3) -> DataFrame:
    """Join documents whose sets of ``size``-word shingles have a Jaccard similarity of ``percent`` or more.

    Returns (``id_column``, n_shingles, component_id), one row per input row:
    ``component_id`` is the least id reachable over links.  Words are runs of
    characters other than white space, A-Z lower-cased.  A text of fewer than
    ``size`` words is one shingle; null and empty texts have none and link with nothing.
    A null id takes part in no link and keeps a null component.  Rows that repeat an id count
    as one document for the links.  Other columns are not read.
    """
    if not 50 < percent <= 100:
        raise ValueError("percent must be above 50 and at most 100")
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    frequent = texts.sparkSession.sparkContext.broadcast(frequent_shingles(texts, size))
    sketches = materialize(texts.mapInArrow(_sketched(size, percent, frequent), _SKETCH), "sketches")

    # Equal sets are one class; from here on, the least id stands for it.
    prints = ["n", "print_a", "print_b"]
    filled = sketches.where("n > 0 AND id IS NOT NULL")
    classes = materialize(filled.groupBy(*prints).agg(F.min("id").alias("first"), F.count("*").alias("copies")), "classes")
    copies = filled.select("id", *prints).join(classes.where("copies > 1"), prints).select(F.col("id").alias("a"), F.col("first").alias("b"))
    copies = materialize(copies.where("a <> b"), "copies")
    later = copies.select(F.col("a").alias("id"))

    # Most rare shingles stand in one text only and can't link anything.
    held = filled.select("id", F.explode("rare").alias("shingle"))
    shared = held.groupBy("shingle").count().where("count > 1")
    held = held.join(materialize(shared.select("shingle"), "shared"), "shingle")
    held = materialize(held.join(later, "id", "left_anti"), "held")
    enough = held.groupBy("id").count().where(F.col("count") >= BOUND).select("id")
    groups = materialize(_groups(filled.select("id", "n", "keys").join(enough, "id", "left_semi")), "groups")

    # A text's shingles against each group's union; in its own group, others must hold them too.
    queries = held.join(groups, "id")
    unions = queries.groupBy("shingle", F.col("grp").alias("other")).agg(
        F.min("n").alias("least"), F.max("n").alias("most"), F.count("*").alias("members")
    )
    near = (F.col("n") * 100 >= F.col("least") * percent) & (F.col("most") * 100 >= F.col("n") * percent)
    opened = queries.join(unions, "shingle").where(near & ((F.col("grp") != F.col("other")) | (F.col("members") > 1)))
    opened = opened.groupBy("id", "grp", "other").count().where(F.col("count") >= BOUND)
    blocks = opened.select(F.xxhash64(F.least("grp", "other"), F.greatest("grp", "other")).alias("block"), "id").distinct()
    blocks = materialize(blocks, "blocks")
    paired = blocks.groupBy("block").count().where("count > 1").select("block")
    blocks = blocks.join(paired, "block", "left_semi")
    links = open_blocks(blocks, texts_of(texts, blocks), percent, size)

    found = connected_components(links.union(copies))
    joined = sketches.select("id", "n").join(found.withColumnRenamed("node", "id"), "id", "left")
    return joined.select(
        F.col("id").alias(id_column), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")
    )
