"""Find passages of benchmark items in documents with one Aho-Corasick scan.

The automaton holds short pieces of the normalised items, cut so that every passage of the
wanted length contains a whole piece.  Where a piece occurs in a text, the match is
extended word by word to both sides; it counts if it is long enough.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from interactome.llm.annotate import annotate
from interactome.llm.words import text_bytes, word_spans

#: Bytes of item text in one automaton; more items are searched in several scans.
BLOCK_BYTES = 4 << 20

# Letters, digits and everything beyond ASCII belong to words.
_LETTERS = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_FOLDED = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)

_FOUND = "n_words long, hits array<struct<start:long,end:long>>, items array<string>"


def _normalised(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, str, np.ndarray]:
    """Bytes, word starts, word ends, words before each text; then all words lower-cased in one
    string, each followed by a space and each text led by one more, and where each word starts there."""
    raw, bounds = text_bytes(texts)
    starts, ends, counts = word_spans(raw, bounds, _LETTERS)
    lengths = ends - starts
    leads = np.repeat(np.arange(1, len(counts)), np.diff(counts))
    at = np.concatenate([[0], np.cumsum(lengths + 1)])[:-1] + leads
    out = np.full(int((lengths + 1).sum()) + len(counts), 32, np.uint8)
    out[np.arange(int(lengths.sum())) + np.repeat(at - np.concatenate([[0], np.cumsum(lengths)])[:-1], lengths)] = _FOLDED[raw[_LETTERS[raw]]]
    return raw, starts, ends, counts, out.tobytes().decode("latin-1"), at


def _item_words(texts: Sequence[str | None]) -> list[list[str]]:
    _, _, _, counts, joined, _ = _normalised(pa.array(texts, pa.string()))
    words = joined.split()
    return [words[a:b] for a, b in zip(counts[:-1], counts[1:])]


def _automaton(items: list[list[str]], window: int) -> ahocorasick.Automaton:
    """Pieces of half a window, each with the items and places where it stands."""
    half = window // 2
    pieces: dict[str, list[tuple[int, int, int]]] = {}
    for k, words in enumerate(items):
        size = half if len(words) >= window else len(words)
        for at in range(0, len(words) - size + 1, half) if words else ():
            pieces.setdefault(f" {' '.join(words[at : at + size])} ", []).append((k, at, size))
    found = ahocorasick.Automaton()
    for piece, places in pieces.items():
        found.add_word(piece, (len(piece), places))
    if pieces:
        found.make_automaton()
    return found


def _scan(block, window: int) -> Callable[[pa.Array], pa.StructArray]:
    made: list = []  # the automaton, built once per task

    def compute(texts: pa.Array) -> pa.StructArray:
        if not made:
            names, item_texts = block.value
            made.extend([names, items := _item_words(item_texts), _automaton(items, window)])
        names, items, automaton = made
        raw, starts, ends, counts, joined, at = _normalised(texts)
        cover = np.zeros(len(starts) + 1, np.int64)
        found: dict[int, set[str]] = {}
        # How far an item has been compared with the text at each offset between them.
        compared: dict[tuple[int, int], int] = {}

        def word(i: int) -> str:
            return joined[at[i] : at[i] + ends[i] - starts[i]]

        for last, (length, places) in automaton.iter(joined) if len(automaton) else ():
            first = int(np.searchsorted(at, last - length + 2))
            text = int(np.searchsorted(counts, first, side="right")) - 1
            low, high = int(counts[text]), int(counts[text + 1])
            for k, place, size in places:
                if first < compared.get((k, first - place), 0):
                    continue
                words, before, after = items[k], 0, size
                while before < place and first - before > low and words[place - before - 1] == word(first - before - 1):
                    before += 1
                while place + after < len(words) and first + after < high and words[place + after] == word(first + after):
                    after += 1
                compared[k, first - place] = first + after
                if before + after >= min(window, len(words)):
                    cover[first - before] += 1
                    cover[first + after] -= 1
                    found.setdefault(text, set()).add(names[k])
        hits = np.flatnonzero(np.cumsum(cover)[:-1] > 0)
        start, end = starts[hits], ends[hits]
        if len(hits):  # bytes of the slice to characters of each text
            points = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
            head = points[text_bytes(texts)[1][np.searchsorted(counts, hits, side="right") - 1]]
            start, end = points[start] - head, points[end] - head
        spans = pa.StructArray.from_arrays([pa.array(start, pa.int64()), pa.array(end, pa.int64())], ["start", "end"])
        return pa.StructArray.from_arrays(
            [
                pa.array(np.diff(counts), pa.int64()),
                pa.ListArray.from_arrays(pa.array(np.searchsorted(hits, counts), pa.int32()), spans),
                pa.array([sorted(x for x in found.get(i, ()) if x is not None) for i in range(len(texts))], pa.list_(pa.string())),
            ],
            ["n_words", "hits", "items"],
        )

    return compute


def find_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    keep: Sequence[str] | None = None,
    text_column: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """Which words of each document repeat ``window`` consecutive words of a benchmark item.

    Returns (row, found): the document's columns (those in ``keep``), and a struct of n_words, hits (start and
    end character of every word that is hit, in the original text) and items (ids as text, sorted).  Words are
    runs of ASCII letters, digits and characters beyond ASCII, A-Z lower-cased.  An item of fewer than ``window``
    words is looked for as a whole; one without words, or null, is never found.  Null texts have no words.
    An item without an id marks words but is not listed.  Items are sent to the tasks in
    blocks of ``BLOCK_BYTES``; each further block is one more scan.
    """
    items = benchmark.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text")).where("text IS NOT NULL")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    found, inputs = documents, list(documents.columns if keep is None else keep)
    context = documents.sparkSession.sparkContext
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k).collect()
        block = context.broadcast(([r["id"] for r in rows], [r["text"] for r in rows]))
        if k == 0:
            passed = None if blocks > 1 else inputs
            found = annotate(documents, text_column, _scan(block, window), _FOUND, passed)
            continue
        more = annotate(found, f"row.{text_column}", _scan(block, window), _FOUND)
        found = more.select(
            "row.row",
            F.struct(
                "found.n_words",
                F.array_sort(F.array_union("row.found.hits", "found.hits")).alias("hits"),
                F.array_sort(F.array_union("row.found.items", "found.items")).alias("items"),
            ).alias("found"),
        )
    return found.select(F.struct(*[F.col(f"row.`{c}`") for c in inputs]).alias("row"), "found")
