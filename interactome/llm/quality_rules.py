"""Quality rules for text: a table of thresholds compiled into one Spark projection.

Every rule bounds one ratio of the text.  All measures are SQL expressions, so a document is
judged where it is read, without user functions and without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """A SQL measure over the columns of ``MEASURES`` and the range that it must lie in."""

    name: str
    measure: str
    least: float
    most: float


#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = tuple(
    "the of and to in that is was for with as on it be by this are not have "
    "der die das und den von mit ist nicht ein eine zu im für auf "
    "le la les des et que qui dans pour par une est du un de sur "
    "el los las en y se por con para una del".split()
)

RULES = (
    Rule("word length", "word_chars / n_words", 2, 12),
    Rule("symbols per word", "n_symbols / n_words", 0, 0.1),
    Rule("stop words per word", "n_stop_words / n_words", 0.02, 1),
    Rule("repeated lines per line", "n_dup_lines / n_lines", 0, 0.5),
)
WINDOW = 8

_SPACE = r"[ \\t-\\r]"
_WORDS = r"regexp_extract_all(text, '[^ \\t-\\r]+', 0)"
_LINES = r"filter(split(text, '\n'), x -> x rlike '[^ \\t-\\r]')"


def _joined(column: str, step: int) -> Column:
    """Numbers of runs twice as long as those in ``column``, which lie ``step`` words apart."""
    return F.expr(f"zip_with({column}, slice({column}, {step + 1}, greatest(size({column}) - {step}, 0)), (x, y) -> xxhash64(x, y))")


#: Words that lie in a window found more than once: the windows in order of their numbers
#: show which repeat, and their places in order how many words they cover together.
_COVERED = f"""
aggregate(
  sort_array(transform(
    filter(ranked, (x, i) -> x.w = get(ranked, i - 1).w OR x.w = get(ranked, i + 1).w),
    x -> x.at)),
  named_struct('words', 0L, 'upto', 0),
  (s, at) -> named_struct('words', s.words + at + {WINDOW} - greatest(s.upto, at), 'upto', at + {WINDOW}),
  s -> s.words)
"""


def measured(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Counts per document that rules can use, under ``id_column``.

    n_words, word_chars, n_symbols, n_stop_words, n_lines (with a word), n_dup_lines (equal to an
    earlier line), n_repeat_words (in windows of eight words found more than once).  Null and
    empty texts have zeros.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    words = texts.withColumns({"words": F.expr(_WORDS), "lines": F.expr(_LINES)})
    listed = ", ".join(f"'{w}'" for w in STOP_WORDS)
    counts = words.select(
        "id",
        F.size("words").cast("long").alias("n_words"),
        F.expr("char_length(translate(text, ' \t\n\u000b\f\r', ''))").cast("long").alias("word_chars"),
        F.expr("char_length(text) - char_length(translate(text, '#*$%&|<>', ''))").cast("long").alias("n_symbols"),
        F.expr(f"size(filter(words, x -> x IN ({listed})))").cast("long").alias("n_stop_words"),
        F.size("lines").cast("long").alias("n_lines"),
        F.expr("size(lines) - size(array_distinct(lines))").cast("long").alias("n_dup_lines"),
        F.expr("transform(words, x -> xxhash64(x))").alias("runs"),
    )
    for step in (1, 2, 4):
        counts = counts.withColumn("runs", _joined("runs", step))
    counts = counts.withColumn("runs", F.expr(f"slice(runs, 1, greatest(size(runs) - {WINDOW - 1}, 0))"))
    ranked = "CASE WHEN size(array_distinct(runs)) < size(runs) THEN sort_array(transform(runs, (x, i) -> named_struct('w', x, 'at', i))) END"
    counts = counts.withColumn("ranked", F.expr(ranked)).drop("runs")
    return counts.withColumn("n_repeat_words", F.coalesce(F.expr(_COVERED), F.lit(0)).cast("long")).drop("ranked").withColumnRenamed("id", id_column)


def passes(rules: Sequence[Rule] = RULES) -> Column:
    """True where every rule holds; a text without words or lines fails."""
    held = F.lit(True)
    for rule in rules:
        held = held & F.coalesce(F.expr(f"try_divide(1.0 * {rule.measure.replace(' / ', ', ')})").between(rule.least, rule.most), F.lit(False))
    return held
