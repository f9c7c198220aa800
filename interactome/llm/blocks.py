"""Exact Jaccard links inside and between small groups of texts.

A similarity join first finds which groups of texts can hold a link at all; this
module opens those groups.  Groups are split so that none holds more than a fixed
number of texts and shingles, whatever the data, and a task compares one or two
groups at a time as a matrix product.  Of the links it finds, it returns a
spanning forest, which has the same connected components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from interactome.llm.words import shingle_sets, slices

GROUP_TEXTS = 256
GROUP_SHINGLES = 1 << 19
#: Blocks of so few texts with so few shingles each are compared many at a time.
FEW_TEXTS = 8
SHORT_SHINGLES = 64
_TILE = 4096
_PLACES = 1 << 21


def split_groups(members: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """Add ``part`` and ``parts`` to (id, n, key): texts that share a key, in parts of bounded size.

    ``totals`` has each key's number of texts and shingles, if they are known; keys that it lacks are left out.
    """
    if totals is None:
        totals = members.groupBy("key").agg(F.count("*").alias("texts"), F.sum("n").alias("shingles"))
    parts = F.greatest(F.ceil(F.col("texts") / GROUP_TEXTS), F.ceil(F.col("shingles") / GROUP_SHINGLES)).cast("int")
    joined = members.join(totals.select("key", parts.alias("parts")), "key")
    return joined.withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))


def _overlaps(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many numbers each two sets share."""
    sizes = np.diff(bounds)
    if len(sizes) == 2:
        shared = len(np.intersect1d(values[: bounds[1]], values[bounds[1] :], assume_unique=True))
        return np.array([[sizes[0], shared], [shared, sizes[1]]], float)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    order = np.argsort(values, kind="stable")
    ranked, owner = values[order], owner[order]
    new = np.concatenate([[True], ranked[1:] != ranked[:-1]])
    column = np.cumsum(new) - 1
    common = np.bincount(column)[column] > 1
    columns, owner = np.unique(column[common], return_inverse=True)[1], owner[common]
    total = np.zeros((len(sizes), len(sizes)))
    edges = np.searchsorted(columns, np.arange(0, columns[-1] + 1 + _TILE, _TILE)) if len(columns) else [0]
    for k, (a, b) in enumerate(zip(edges[:-1], edges[1:])):
        tile = np.zeros((len(sizes), _TILE), np.float32)
        tile[owner[a:b], columns[a:b] - k * _TILE] = 1
        total += tile @ tile.T
    np.fill_diagonal(total, sizes)
    return total


def forest(values: np.ndarray, bounds: np.ndarray, percent: int) -> np.ndarray:
    """The first text that each text is linked with, over any number of links; itself if none."""
    sizes = np.diff(bounds)
    shared = _overlaps(values, bounds)
    linked = (100 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared)) & (shared > 0)
    root = np.arange(len(sizes))
    linked[root, root] = True
    while True:
        least = np.where(linked, root[None, :], len(root)).min(axis=1)
        if (least == root).all():
            return root
        root = np.minimum(root, least)


def _linked(values: np.ndarray, bounds: np.ndarray, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Whether the texts ``a`` and ``b`` of each pair are linked, for many pairs of short texts at once."""
    sizes = np.diff(bounds)
    used = np.unique(np.concatenate([a, b]))
    held = np.arange(sizes[used].max(initial=0)) < sizes[used][:, None]
    none = ~np.uint64(0)
    sets = np.full(held.shape, none)
    sets[held] = values[np.repeat(np.isin(np.arange(len(sizes)), used), sizes)]
    both = np.concatenate([sets[np.searchsorted(used, a)], sets[np.searchsorted(used, b)]], axis=1)
    both.sort(axis=1)
    shared = ((both[:, 1:] == both[:, :-1]) & (both[:, 1:] != none)).sum(axis=1)
    return (100 * shared >= percent * (sizes[a] + sizes[b] - shared)) & (shared > 0)


def _links(rows: pa.RecordBatch, percent: int, size: int) -> pa.RecordBatch:
    """The forests of whole blocks, as (a, b)."""
    block, ids = rows["block"].to_numpy(), rows["id"].to_numpy()
    values, bounds = shingle_sets(rows["text"], size)
    starts = np.concatenate([[0], np.flatnonzero(block[1:] != block[:-1]) + 1])
    n_texts = np.diff(np.append(starts, len(block)))
    root = np.arange(len(block))
    # Most blocks are a few short texts; all their pairs are compared together.
    few = (n_texts <= FEW_TEXTS) & (np.maximum.reduceat(np.diff(bounds), starts) <= SHORT_SHINGLES)
    pairs = [(starts[few & (n_texts == n)][:, None] + np.stack(np.triu_indices(n, 1))[:, None]).reshape(2, -1) for n in range(2, FEW_TEXTS + 1)]
    a, b = np.concatenate(pairs, axis=1)
    linked = _linked(values, bounds, a, b, percent)
    a, b = a[linked], b[linked]
    while (root[a] != root[b]).any():
        least = np.minimum(root[a], root[b])
        np.minimum.at(root, a, least)
        np.minimum.at(root, b, least)
    for low, n in zip(starts[~few].tolist(), n_texts[~few].tolist()):
        if n > 1:
            at = bounds[low : low + n + 1]
            root[low : low + n] = low + forest(values[at[0] : at[-1]], at - at[0], percent)
    moved = np.flatnonzero(root != np.arange(len(block)))
    return pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(ids[root[moved]])], ["a", "b"])


def _opened(percent: int, size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None  # the last block may go on in the next piece
        for piece in slices(batches, "text"):
            rows = pa.Table.from_batches([kept, piece] if kept else [piece]).combine_chunks().to_batches()[0]
            block = rows["block"].to_numpy()
            last = int(np.flatnonzero(np.concatenate([[True], block[1:] != block[:-1]]))[-1])
            kept = rows.slice(last)
            if last:
                yield _links(rows.slice(0, last), percent, size)
        if kept:
            yield _links(kept, percent, size)

    return run


def _sieve(bits) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(np.unpackbits(bits.value).view(bool)[batch["place"].to_numpy()]))

    return run


def texts_of(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """Those of the texts (id, text) whose id is in the stored table ``ids``, and few others.

    Tasks look ids up in a bit table of fixed size before any text is shuffled.  However many
    ids there are, none is missed; with very many, more texts pass that a later join drops.
    """
    place = F.pmod(F.xxhash64("id"), F.lit(_PLACES)).cast("int").alias("place")
    bits = np.zeros(_PLACES, bool)
    bits[ids.select(place).distinct().toArrow()["place"].to_numpy()] = True
    shared = texts.sparkSession.sparkContext.broadcast(np.packbits(bits))
    fields = "id long, text string, place int"
    return texts.where("id IS NOT NULL").select("id", "text", place).mapInArrow(_sieve(shared), fields).select("id", "text")


def open_blocks(blocks: DataFrame, texts: DataFrame, percent: int, size: int) -> DataFrame:
    """Links (a, b) among the texts of each block: a spanning forest of all pairs at ``percent`` or more.

    ``blocks`` has (block, id), ``texts`` has (id, text); shingles have ``size`` words.
    """
    held = blocks.join(texts, "id").select("block", "id", "text").repartition("block").sortWithinPartitions("block", "id")
    return held.mapInArrow(_opened(percent, size), "a long, b long")
