"""Find stretches of text that repeat the same words over and over.

A run is a stretch of consecutive words in which words one ``period`` apart are identical, at least four periods
long and as long as possible.  Candidates come from a block convolution: at each scale B = 2, 4, 8, ... a text has
a block every B words, and the sum of squared differences between a block and the words up to 2B further on is
computed exactly modulo a prime, by a number-theoretic transform.  A sum of zero is an occurrence of the block, and
its distance is a candidate period.  Every run holds a block that occurs again one period later, so none is missed.
Candidates are then extended word by word, which also rejects sums that are a multiple of the prime.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from interactome.llm.annotate import annotate

MIN_PERIODS = 4
MIN_WORDS = 6
# Longer blocks are looked up by their first words; the extension compares the rest.
BLOCK_WORDS = 32
# A prime with roots of unity of order 64.  Sums of 64 products of numbers below it are exact in a double.
PRIME = 7340033
_GENERATOR = 3
# Blocks transformed at once, and bytes and words handled at once, which bound the memory for very long texts.
_CHUNK = 1 << 11
_PIECE = 1 << 20

FOUND = "runs array<struct<start: long, length: long, period: long>>, collapsed_sha256 string"
_SPACE = re.compile(rb"[ \t-\r]")


def _reduced(x: np.ndarray) -> np.ndarray:
    """``x`` modulo the prime, exact for whole numbers below 2**52."""
    return x - np.floor(x / PRIME) * PRIME


def _transform(n: int, inverse: bool = False) -> np.ndarray:
    """The matrix of the number-theoretic transform of ``n`` numbers."""
    root = pow(_GENERATOR, (PRIME - 1) // n * (n - 1 if inverse else 1), PRIME)
    scale = pow(n, -1, PRIME) if inverse else 1
    powers = np.array([pow(root, k, PRIME) * scale % PRIME for k in range(n)], float)
    return powers[np.outer(np.arange(n), np.arange(n)) % n]


_FORWARD = {n: _transform(n) for n in (8, 16, 32, 64)}
_INVERSE = {n: _transform(n, inverse=True) for n in _FORWARD}


def _occurrences(words: np.ndarray, blocks: np.ndarray, size: int, first: int, last: int) -> tuple[np.ndarray, np.ndarray]:
    """Blocks of ``size`` words that occur again ``first`` to ``last`` words later: their positions and the distances."""
    lags = min(max(size, 4), last - first + 1)
    n = next(n for n in _FORWARD if n >= size + lags - 1)
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for at in range(0, len(blocks), _CHUNK):
        starts = blocks[at : at + _CHUNK]
        head = np.zeros((len(starts), n))
        # Turned round, so that the product of the transforms is a correlation.
        head[:, -np.arange(size) % n] = words[starts[:, None] + np.arange(size)]
        spectrum = _reduced(head @ _FORWARD[n])
        head_squares = _reduced(head * head).sum(1, keepdims=True)
        for shift in range(first, last + 1, lags):
            window = words[starts[:, None] + shift + np.arange(n)]
            dots = _reduced(_reduced(spectrum * _reduced(window @ _FORWARD[n])) @ _INVERSE[n][:, :lags])
            squares = np.cumsum(_reduced(window * window), axis=1)
            sums = squares[:, size - 1 : size - 1 + lags].copy()
            sums[:, 1:] -= squares[:, : lags - 1]
            block, lag = np.nonzero(_reduced(sums + head_squares - 2 * dots) == 0)
            found.append((starts[block], lag + shift))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _equal_words(a: np.ndarray, b: np.ndarray) -> int:
    """How many words ``a`` and ``b`` have in common from the start, looking at no more than twice as many."""
    done, step = 0, 64
    while done < len(a):
        differ = a[done : done + step] != b[done : done + step]
        if differ.any():
            return done + int(differ.argmax())
        done, step = done + step, 2 * step
    return len(a)


class _Runs:
    """Runs found so far, over all texts."""

    def __init__(self) -> None:
        self.rows: list[tuple[int, int, int]] = []
        self.starts = self.reach = np.zeros(0, np.int64)

    def add(self, rows: list[tuple[int, int, int]]) -> None:
        if rows:
            self.rows += rows
            spans = np.array(sorted((start, end) for start, end, _ in self.rows))
            self.starts, self.reach = spans[:, 0], np.maximum.accumulate(spans[:, 1])

    def cover(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Which stretches lie inside one run."""
        before = np.searchsorted(self.starts, starts, "right")
        return np.concatenate([[-1], self.reach])[before] >= ends


def periodic_runs(words: np.ndarray, bounds: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs as (start, end, period) by start, then period, of texts whose word numbers lie one after another.

    ``bounds`` are the texts' starts and the end of the last one; no run goes from one text into the next.

    Periods are tried from the smallest up.  A stretch of two periods inside a run found before can't belong to a new run,
    since both periods would be multiples of a smaller one; so blocks inside long runs are looked up no further.
    """
    longest = int(np.diff(bounds).max(initial=0)) // MIN_PERIODS
    numbers = np.concatenate([words % PRIME, np.zeros(4 * longest + 4 * BLOCK_WORDS, words.dtype)]).astype(float)
    runs = _Runs()
    scale, first, last = 2, 1, 4
    while first <= longest:
        counts = np.where(np.diff(bounds) >= MIN_PERIODS * first, -(-np.diff(bounds) // scale), 0)
        ends = np.cumsum(counts)
        blocks = np.repeat(bounds[:-1], counts) + (np.arange(ends[-1]) - np.repeat(ends - counts, counts)) * scale
        stops = np.repeat(bounds[1:], counts)
        open_blocks = (blocks + 2 * first <= stops) & ~runs.cover(blocks, np.minimum(blocks + 2 * last, stops))
        places, distances = _occurrences(numbers, blocks[open_blocks], min(scale, BLOCK_WORDS), first, last)
        order = np.lexsort((places, distances))
        places, distances = places[order], distances[order]
        for places in np.split(places, np.flatnonzero(np.diff(distances)) + 1) if len(places) else []:
            period = int(distances[0])
            distances = distances[len(places) :]
            runs.add(_extended(words, bounds, places[~runs.cover(places, places + 2 * period)], period, runs))
        scale, first, last = 2 * scale, last + 1, 4 * scale
    return sorted(runs.rows, key=lambda r: (r[0], r[2]))


def _extended(words: np.ndarray, bounds: np.ndarray, places: np.ndarray, period: int, smaller: _Runs) -> list[tuple[int, int, int]]:
    """The runs of this period around the given places, in rising order."""
    found = []
    done = 0
    for place in places.tolist():
        if place + period < done:
            continue
        text = int(np.searchsorted(bounds, place, "right"))
        begin, stop = int(bounds[text - 1]), int(bounds[text])
        if place + 2 * period > stop:
            continue
        done = place + period + _equal_words(words[place : stop - period], words[place + period : stop])
        back = _equal_words(words[begin:place][::-1], words[begin + period : place + period][::-1])
        start = place - back
        if done - start >= max(MIN_WORDS, MIN_PERIODS * period) and not smaller.cover(np.array([start]), np.array([done]))[0]:
            found.append((start, done, period))
    return found


def _pieces(text: bytes) -> Iterator[bytes]:
    """A text in pieces of about a megabyte, cut at white space."""
    at = 0
    while at < len(text):
        cut = _SPACE.search(text, at + _PIECE)
        end = cut.start() if cut else len(text)
        yield text[at:end]
        at = end


def _collapsed(names: list[bytes], words: np.ndarray, runs: list[tuple[int, int, int]]) -> str:
    """Hash of the words, joined by single spaces, without those that a run repeats."""
    kept = np.ones(len(words), bool)
    for start, end, period in runs:
        kept[start + period : end] = False
    digest = hashlib.sha256()
    words = words[kept]
    for at in range(0, len(words), _PIECE):
        digest.update(b" " * (at > 0) + b" ".join(map(names.__getitem__, words[at : at + _PIECE].tolist())))
    return digest.hexdigest()


def _find(texts: pa.Array) -> pa.StructArray:
    numbers: dict[bytes, int] = {}
    parts, sizes = [np.zeros(0, np.int64)], [0]
    for text in texts:
        found = [np.array([numbers.setdefault(w, len(numbers)) for w in piece.split()], np.int64) for piece in _pieces((text.as_py() or "").encode())]
        parts += found
        sizes.append(sum(map(len, found)))
    words, bounds = np.concatenate(parts), np.cumsum(sizes)
    names = list(numbers)
    of_text: list[list[tuple[int, int, int]]] = [[] for _ in range(len(texts))]
    for start, end, period in periodic_runs(words, bounds):
        text = int(np.searchsorted(bounds, start, "right")) - 1
        of_text[text].append((start - int(bounds[text]), end - int(bounds[text]), period))
    hashes = [_collapsed(names, words[a:b], runs) for a, b, runs in zip(bounds, bounds[1:], of_text)]
    rows = [[{"start": s, "length": e - s, "period": p} for s, e, p in runs] for runs in of_text]
    item = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
    return pa.StructArray.from_arrays([pa.array(rows, pa.list_(item)), pa.array(hashes, pa.string())], ["runs", "collapsed_sha256"])


def find_runs(documents: DataFrame, text_column: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """Each document's runs and a hash of its text without the repetitions, as structs ``row`` and ``found``.

    Words are separated by white space and compared exactly.  ``runs`` lists start (a word number from 0), length and
    period, by start, then period.  The hash is of the words joined by single spaces, without those that lie in a run but
    after its first period.  A null or empty text has no runs and the hash of an empty text.  Each row stands for itself,
    so repeated rows get the same result.
    """
    return annotate(documents, text_column, _find, FOUND, keep)
