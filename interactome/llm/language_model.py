"""Score texts with a hidden Markov language model learned from the corpus.

Latent states emit symbols.  The most frequent words are symbols of their own; every other word
belongs to a class by its last letters, and a class shows its words by their counts in the corpus.  A
text's probability is thus the exact likelihood of its symbols times the share of each
word in its class, and any word, seen or not, has one.  Expected counts of
Baum-Welch training are summed by Spark over all training texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from interactome.llm import hidden_markov
from interactome.llm.frequent import most_frequent
from interactome.llm.words import lists, slices, text_bytes, word_numbers, word_spans
from interactome.sources.tables import materialize

#: Words that tasks look up by themselves, at most; the counts of all others are joined.
LEXICON = 1 << 17
#: Frequent words that are symbols of their own, at most.
OWN_SYMBOLS = 4096
CLASSES = 1021
STATES = 8
#: Texts for the starting point of training, at most; the model's counts come from all training texts.
FIRST_TEXTS = 600
#: Longer texts are left out of the starting point.
FIRST_BYTES = 50_000
ROUNDS = 2
_BATCH = 1 << 20
_END = CLASSES  # the symbol after the last word; own symbols follow


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word's number and class, and the number of words before each text."""
    raw, bounds = text_bytes(texts)
    starts, ends, _ = word_spans(raw, bounds)
    words, counts = word_numbers(texts)
    last = raw[ends - 1].astype(np.int32)
    before = np.where(ends - starts > 1, raw[ends - 2], 0)
    return words, (last * 257 + before) % CLASSES, counts


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def close() -> pa.RecordBatch:
        words, classes = (np.concatenate(x) for x in zip(*held))
        held.clear()
        found, at, n = np.unique(words, return_index=True, return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(classes[at].astype(np.int32)), pa.array(n.astype(np.int64))], ["word", "class", "n"])

    for piece in slices(batches, "text"):
        held.append(_words(piece["text"])[:2])
        if sum(len(w) for w, _ in held) > 4 * _BATCH:
            yield close()
    if held:
        yield close()


class Lexicon(NamedTuple):
    """Frequent words in rising order, with their counts and symbols, and totals of all training texts."""

    words: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray  # -1: that of the word's class
    class_size: np.ndarray  # log10 of what counts in a class are divided by
    tokens: int
    kinds: int
    texts: int
    n_symbols: int

    def places(self, words: np.ndarray) -> np.ndarray:
        """Where each word stands in the lexicon, or -1."""
        if not len(self.words):
            return np.full(len(words), -1)
        heads = np.searchsorted(self.words >> np.uint64(44), np.arange((1 << 20) + 1, dtype=np.uint64))
        part = (words >> np.uint64(44)).astype(np.int64)
        at, end, found = heads[part], heads[part + 1], np.full(len(words), -1)
        open_ = np.flatnonzero(at < end)
        while len(open_):
            same = self.words[at[open_]] == words[open_]
            found[open_[same]] = at[open_[same]]
            at[open_] += 1
            open_ = open_[~same & (at[open_] < end[open_])]
        return found


def _lexicon(counts: DataFrame, texts: int) -> Lexicon:
    per_class = counts.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("kinds")).toArrow()
    size, kinds = np.zeros(CLASSES), np.zeros(CLASSES)
    size[per_class["class"].to_numpy()], kinds[per_class["class"].to_numpy()] = per_class["n"].to_numpy(), per_class["kinds"].to_numpy()
    tokens, distinct = int(size.sum()) + texts, int(kinds.sum()) + (texts > 0)
    top = most_frequent(counts, LEXICON)
    words, classes, n = top["word"].to_numpy().astype(np.int64).view(np.uint64), top["class"].to_numpy(), top["n"].to_numpy()
    order = np.argsort(words)
    words, classes, n = words[order], classes[order], n[order]
    own = np.lexsort((words, -n))[:OWN_SYMBOLS]
    symbols = np.full(len(words), -1)
    symbols[own] = _END + 1 + np.arange(len(own))
    np.subtract.at(size, classes[own], n[own])
    np.subtract.at(kinds, classes[own], 1)
    return Lexicon(words, n, symbols, np.log10(size + 0.5 * (kinds + 1)), tokens, distinct, texts, _END + 1 + len(own))


def _sequences(texts: pa.Array, lexicon: Lexicon) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Symbols with their ends and text bounds; then per word its number, place and class, and word counts."""
    words, classes, counts = _words(texts)
    places = lexicon.places(words)
    own = np.where(places >= 0, lexicon.symbols[places] if len(lexicon.words) else -1, -1)
    bounds = counts + np.arange(len(counts))
    symbols = np.full(bounds[-1], _END, np.int32)
    symbols[np.arange(len(words)) + np.repeat(np.arange(len(texts)), np.diff(counts))] = np.where(own >= 0, own, classes)
    return symbols, bounds, words, places, np.where(own >= 0, -1, classes), counts


def _joined(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    symbols = np.concatenate([s for s, _ in parts])
    return symbols, np.concatenate([[0], np.cumsum(np.concatenate([np.diff(b) for _, b in parts]))])


def _expected(lexicon, model) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, total = [], np.zeros(0)

        def close() -> np.ndarray:
            counts = hidden_markov.expected_counts(model.value, *_joined(held))
            held.clear()
            return np.concatenate([c.ravel() for c in counts])

        for piece in slices(batches, "text"):
            held.append(_sequences(piece["text"], lexicon.value)[:2])
            if sum(len(s) for s, _ in held) > _BATCH:
                total = close() + (total if len(total) else 0)
        if held:
            total = close() + (total if len(total) else 0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total)), pa.int32()), pa.array(total, pa.float64())], ["cell", "n"])

    return run


def train(texts: DataFrame, counts: DataFrame) -> tuple[Lexicon, hidden_markov.Model]:
    """The lexicon and the trained model; ``texts`` has (id, text), ``counts`` the stored word counts."""
    context = texts.sparkSession.sparkContext
    lexicon = _lexicon(counts, texts.count())
    chosen = materialize(texts.select("id").orderBy(F.xxhash64("id"), "id").limit(FIRST_TEXTS), "first")
    sample = texts.join(chosen.distinct(), "id", "left_semi").where(F.octet_length("text") <= FIRST_BYTES).select("text").toArrow()["text"]
    sample = sample.combine_chunks() if sample.num_chunks else pa.array([], pa.string())
    symbols, bounds = _sequences(sample, lexicon)[:2]
    model = hidden_markov.first_guess(symbols, lexicon.n_symbols, STATES)
    for _ in range(20 if len(symbols) else 0):
        model = hidden_markov.from_counts(*hidden_markov.expected_counts(model, symbols, bounds))
    shared = context.broadcast(lexicon)
    for _ in range(ROUNDS):
        summed = texts.select("text").mapInArrow(_expected(shared, context.broadcast(model)), "cell int, n double")
        table = summed.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
        cells = np.zeros(STATES + STATES**2 + lexicon.n_symbols * STATES)
        cells[table["cell"].to_numpy()] = table["n"].to_numpy()
        start, turns, shows = np.split(cells, [STATES, STATES + STATES**2])
        model = hidden_markov.from_counts(start, turns.reshape(STATES, STATES), shows.reshape(-1, STATES))
    return lexicon, model


def _scored(lexicon, model) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = lexicon.value
        logs = np.append(np.log10(known.counts + 0.5), 0)
        per_word = np.append(known.class_size, 0)
        held: list[tuple] = []

        def close() -> Iterator[pa.RecordBatch]:
            score = hidden_markov.log10_likelihood(model.value, *_joined([h[:2] for h in held]))
            done = 0
            for symbols, bounds, ids, sums, rare in held:
                n = len(bounds) - 1
                columns = [ids, pa.array(np.diff(bounds), pa.int64()), *(pa.array(s) for s in sums[:2]), pa.array(score[done : done + n] + sums[2]), rare]
                done += n
                yield pa.RecordBatch.from_arrays(columns, ["id", "n_tokens", "n_known", "base", "score", "rare"])
            held.clear()

        for piece in slices(batches, "text"):
            symbols, bounds, words, places, classes, counts = _sequences(piece["text"], known)
            sums = [np.zeros(len(piece), np.int64), np.zeros(len(piece)), np.zeros(len(piece))]
            full = np.flatnonzero(counts[:-1] < counts[1:])
            in_class = np.where(classes >= 0, logs[places], 0) - per_word[classes]
            for total, values in zip(sums, ((places >= 0).astype(np.int64), logs[places], in_class)):
                if len(full):
                    total[full] = np.add.reduceat(values, counts[full])
            rare = places < 0
            held.append((symbols, bounds, piece["id"], sums, lists(words[rare], np.concatenate([[0], np.cumsum(rare)])[counts])))
            if sum(len(h[0]) for h in held) > _BATCH:
                yield from close()
        if held:
            yield from close()

    return run


def score_documents(documents: DataFrame, learned_from: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Log10 probability of every text under the hidden Markov model and under word counts alone.

    The model learns from the rows where ``learned_from`` is true.  Returns, one row per input row, the id, n_tokens (words and
    one end), n_known (tokens that the training texts hold), train_tokens, base_score (by smoothed word counts) and score.
    Words are runs of characters other than white space, A-Z lower-cased.  Null and empty texts are just an end.  Without any
    training text every token is new.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    training = documents.where(learned_from).select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    counts = training.select("text").mapInArrow(_counted, "word long, class int, n long")
    counts = materialize(counts.groupBy("word").agg(F.first("class").alias("class"), F.sum("n").alias("n")), "words")
    lexicon, model = train(training, counts)
    context = documents.sparkSession.sparkContext
    id_type = texts.schema["id"].dataType.simpleString()
    scored = texts.mapInArrow(
        _scored(context.broadcast(lexicon), context.broadcast(model)),
        f"id {id_type}, n_tokens long, n_known long, base double, score double, rare array<long>",
    )
    scored = materialize(scored.withColumn("row", F.monotonically_increasing_id()), "scores")

    rare = scored.select("row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word", "left")
    rare = rare.groupBy("row").agg(F.count("n").alias("seen"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("more"))
    end = int(lexicon.texts > 0)
    log_end, log_all = float(np.log10(lexicon.texts + 0.5)), float(np.log10(lexicon.tokens + 0.5 * (lexicon.kinds + 1)))
    more = F.coalesce("more", F.lit(0.0))
    return scored.drop("rare").join(rare, "row", "left").select(
        F.col("id").alias(id_column),
        "n_tokens",
        (F.col("n_known") + F.coalesce("seen", F.lit(0)) + end).alias("n_known"),
        F.lit(lexicon.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + more + log_end - F.col("n_tokens") * log_all).alias("base_score"),
        (F.col("score") + more).alias("score"),
    )
