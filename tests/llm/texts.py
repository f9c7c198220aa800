"""Small document tables, made up for the tests, with odd rows among them."""

from __future__ import annotations

import random

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, row string, found string, id long"

WORDS = {
    "en": "the of and with house water never under light stone bring after small green window".split(),
    "de": "der die und mit haus wasser niemals unter licht stein bringen nach klein grün fenster".split(),
    "fr": "le la et avec maison eau jamais sous lumière pierre porter après petit vert fenêtre".split(),
}


def prose(seed: int, n: int, lang: str = "en") -> str:
    draw = random.Random(seed)
    words = [draw.choice(WORDS[lang]) + draw.choice(("", "", "s", "er", "ing", str(draw.randrange(300)))) for _ in range(n)]
    return " ".join(w + ("." if i % 9 == 8 else "") + ("\n" if i % 45 == 44 else "") for i, w in enumerate(words))


def rows() -> list[tuple]:
    """Prose, equal and nearly equal texts, and rows that are null, empty, blank, short or very long."""
    texts = [prose(i, 30 + 7 * i, ("en", "de", "fr")[i % 3]) for i in range(30)]
    long = prose(77, 120)
    texts += [long, long, long.upper(), long.replace("house", "home", 1), long + " more", prose(5, 4000)]
    texts += [None, "", " \n\t ", "a", "A b", "a b c", "1234 -- 5678", "word " * 400, "é" * 5000, "x" * 100_000]
    return [(i, t, None if i % 7 == 0 else ("en", "de", "fr")[i % 3], None if i % 11 == 0 else f"s{i % 4}", None, "clash", "clash", -i) for i, t in enumerate(texts)]


def documents(spark, content: list[tuple] | None = None):
    return spark.createDataFrame(rows() if content is None else content, COLUMNS).repartition(3)
