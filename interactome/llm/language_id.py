"""Language identification by prediction by partial matching over bytes.

For every language, a context tree of up to three bytes says how likely the next byte is; a byte not
seen after a context escapes to the next shorter one.  The sum over a text is the exact
length of its code under each language's frozen counts, and the shortest code wins.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from interactome.llm.annotate import annotate
from interactome.llm.words import slices, text_bytes
from interactome.sources.tables import materialize

#: Labelled documents per language that the trees are grown from, at most; taken by a hash of the id.
TRAINING_DOCUMENTS = 400
UNDETERMINED = "und"
_SYMBOLS = 64

# a-z and A-Z have symbols 1-26, bytes beyond ASCII share the rest, everything else is a gap.
_symbol = np.zeros(256, np.int32)
_symbol[97:123] = _symbol[65:91] = np.arange(1, 27)
_symbol[128:] = 27 + (np.arange(128) % 64) % 37
_LETTER = re.compile(r"[^\W\d_]")


def _runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each byte with the three before it as one number of four symbols, and where each text starts."""
    raw, bounds = text_bytes(texts)
    symbols = _symbol[raw]
    heads = bounds[:-1][bounds[:-1] < bounds[1:]]
    runs, shifted = symbols.copy(), symbols
    for k in (1, 2, 3):
        shifted = np.concatenate([[0], shifted[:-1]]).astype(np.int32)[: len(raw)]
        shifted[heads] = 0
        runs += shifted << (6 * k)
    return runs, bounds


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in slices(batches, "text"):
        runs, bounds = _runs(piece["text"])
        langs = piece["lang"].dictionary_encode()
        owner = np.repeat(langs.indices.to_numpy(), np.diff(bounds)).astype(np.int64)
        keys, n = np.unique((owner << 24) | runs, return_counts=True)
        yield pa.RecordBatch.from_arrays(
            [langs.dictionary.take(pa.array(keys >> 24)), pa.array(keys & 0xFFFFFF), pa.array(n.astype(np.int64))], ["lang", "run", "n"]
        )


def train(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang") -> tuple[list[str], np.ndarray, np.ndarray]:
    """Languages, and how often each run of four symbols occurs in each: (names, runs, counts)."""
    labelled = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(lang_column).alias("lang"))
    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    chosen = labelled.select("id", "lang").withColumn("place", F.row_number().over(order)).where(F.col("place") <= TRAINING_DOCUMENTS)
    sample = labelled.join(materialize(chosen.select("id").distinct(), "sample"), "id", "left_semi").select("lang", "text")
    counts = sample.mapInArrow(_counted, "lang string, run long, n long").groupBy("lang", "run").agg(F.sum("n").alias("n")).toArrow()
    names = sorted(set(counts["lang"].to_pylist()))
    runs, row = np.unique(counts["run"].to_numpy(), return_inverse=True)
    table = np.zeros((len(runs), len(names)))
    table[row, np.searchsorted(names, counts["lang"].to_pylist()) if names else row] = counts["n"].to_numpy()
    return names, runs, table


class ContextTrees:
    """Code lengths in bits for every run of symbols, by language."""

    def __init__(self, runs: np.ndarray, counts: np.ndarray):
        languages = counts.shape[1]
        shorter, self.bits = np.full((1, languages), np.log2(_SYMBOLS)), None
        for order in range(3):  # dense tables for contexts of none, one and two symbols
            seen = np.zeros((_SYMBOLS ** (order + 1), languages))
            np.add.at(seen, runs % len(seen), counts)
            shorter, escape = self._level(seen.reshape(-1, _SYMBOLS, languages), shorter)
        self.pairs = shorter.astype(np.float32)
        total, kinds = np.zeros((_SYMBOLS**3, languages)), np.zeros((_SYMBOLS**3, languages))
        np.add.at(total, runs >> 6, counts)
        np.add.at(kinds, runs >> 6, counts > 0)
        self.escape = np.where(total > 0, np.log2(np.maximum(total + kinds, 1) / np.maximum(kinds, 1)), 0).astype(np.float32)
        context = runs >> 6
        missed = self.escape[context] + self.pairs[runs % _SYMBOLS**3]
        held = np.log2(np.maximum(total + kinds, 1)[context] / np.maximum(counts, 1))
        self.exact = np.where(counts > 0, held, missed).astype(np.float32)
        self.place = np.full(_SYMBOLS**4, -1, np.int32)
        self.place[runs] = np.arange(len(runs))

    @staticmethod
    def _level(seen: np.ndarray, shorter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        total, kinds = seen.sum(axis=1, keepdims=True), (seen > 0).sum(axis=1, keepdims=True)
        escape = np.where(total > 0, np.log2(np.maximum(total + kinds, 1) / np.maximum(kinds, 1)), 0)
        below = shorter.reshape(-1, _SYMBOLS, shorter.shape[-1]) if len(shorter) > 1 else shorter[None]
        # A context of k symbols falls back on the one without its first symbol.
        missed = escape + np.tile(below, (len(seen) // len(below), 1, 1))
        bits = np.where(seen > 0, np.log2(np.maximum(total + kinds, 1) / np.maximum(seen, 1)), missed)
        return bits.reshape(-1, seen.shape[-1]), escape

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Bits of each text's code under each language."""
        runs, bounds = _runs(texts)
        place = self.place[runs]
        bits = self.exact[place]
        missed = np.flatnonzero(place < 0)
        bits[missed] = self.escape[runs[missed] >> 6] + self.pairs[runs[missed] & (_SYMBOLS**3 - 1)]
        result = np.zeros((len(texts), bits.shape[1]))
        full = np.flatnonzero(bounds[:-1] < bounds[1:])
        if len(full):
            result[full] = np.add.reduceat(bits, bounds[full], axis=0, dtype=np.float64)
        return result


def _has_letter(texts: pa.Array) -> np.ndarray:
    # The pattern also finds signs such as ½ and ², which are no letters.
    return np.array([t is not None and any(found[0].isalpha() for found in _LETTER.finditer(t)) for t in texts.to_pylist()], bool)


def _judged(model) -> Callable[[pa.Array], pa.StructArray]:
    made: list[ContextTrees] = []

    def compute(texts: pa.Array) -> pa.StructArray:
        names, runs, counts = model.value
        lang, score = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
        known = _has_letter(texts)
        if names and known.any():
            if not made:
                made.append(ContextTrees(runs, counts))
            bits = made[0].lengths(texts)
            best = bits.argmin(axis=1)
            share = 1 / np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000)).sum(axis=1)
            lang[known], score[known] = np.array(names, object)[best[known]], share[known]
        return pa.StructArray.from_arrays([pa.array(lang, pa.string()), pa.array(score)], ["lang", "score"])

    return compute


def identify(documents: DataFrame, model: tuple[list[str], np.ndarray, np.ndarray], keep: Sequence[str] | None = None, text_column: str = "text") -> DataFrame:
    """Each document's language and the language's share of the probability of all.

    Returns (row, found): the document's columns (those in ``keep``) and a struct of lang and score.  A text that is
    null or has no letter is ``und`` with score 0, and so is every text if no language was learned.  Of equal
    codes the first language by name wins.
    """
    return annotate(documents, text_column, _judged(documents.sparkSession.sparkContext.broadcast(model)), "lang string, score double", keep)


def fold(id_column: str, folds: int) -> Column:
    """A fixed, even split of documents by their ids."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % folds
