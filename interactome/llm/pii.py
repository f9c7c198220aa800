"""Personal data in text: rules vote on candidate spans, and a classifier decides.

Strict patterns find e-mail addresses, IP addresses, card and phone numbers.  Looser patterns
propose further spans.  Labelers of three kinds (patterns, gazetteers and nearby words) vote on every
span or abstain; expectation-maximisation estimates from their agreement alone how reliable each is,
and a logistic classifier on votes and shape learns from the resulting probabilities.  What
the strict patterns find always stays.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from interactome.llm.annotate import annotate

KINDS = ("email", "ip", "card", "phone")
_SPANS = "spans array<struct<start:long,order:int,kind:string,end:long,strict:boolean,traits:string>>"

_ANY = re.compile("[0-9@]|[ (\\[]at[ )\\]]", re.ASCII)
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile("[^0-9]+")

# Spans that the strict patterns leave out: spelled-out addresses, IPv6, numbers without a plus sign.
_LOOSE = (
    ("email", re.compile(r"(?<![\w.-])[\w.-]{1,64} ?[(\[]? ?at ?[)\]]? ?[\w-]{1,63}(?: ?[(\[] ?dot ?[)\]] ?| dot )[a-z]{2,10}(?!\w)", re.ASCII)),
    ("ip", re.compile(r"(?<![\w:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![\w:])")),
    ("phone", re.compile(r"(?<![\w+.-])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ .-])[0-9]{3,4}[ .-][0-9]{3,4}(?![\w-])")),
    ("card", re.compile(r"(?<![\w-])[0-9]{4}(?:[ -][0-9]{4}){3}(?![\w-])")),
)

# Gazetteers: what well-formed values begin or end with.
TOP_DOMAINS = frozenset("com org net edu gov int mil info biz io eu de fr es uk us ch at be nl it pl se no dk fi pt ie ca au nz jp cn in br mx ar".split())
CALLING_CODES = ("1", "20", "27", "30", "31", "32", "33", "34", "36", "39", "40", "41", "43", "44", "45", "46", "47", "48", "49", "51", "52", "54", "55", "61", "64", "81", "82", "86", "90", "91", "351", "353", "358")
CARD_PREFIXES = ("34", "37", "4", "51", "52", "53", "54", "55", "6011", "65", "35", "36", "38", "2")
_FOR = {
    "email": re.compile(r"mail|contact|write|@|correo|courriel|kontakt"),
    "ip": re.compile(r"\bip\b|address|server|host|login|client"),
    "card": re.compile(r"card|visa|credit|debit|pay|karte|carte|tarjeta"),
    "phone": re.compile(r"phone|call|tel|mobile|fax|contact|anruf|llam|appel"),
}
_AGAINST = re.compile(r"version|isbn|issn|order|invoice|token|serial|figure|page|section|doi|sha|hash")


def _luhn(digits: str) -> bool:
    turned = [int(c) * 2 if i % 2 else int(c) for i, c in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in turned) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    # From each @ outwards, so that long runs of letters are read once.
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            yield start, free
        at = text.find("@", max(at + 1, free))


def _strict(text: str) -> Iterator[tuple[str, int, int]]:
    for start, end in _emails(text):
        yield "email", start, end
    for m in _IP.finditer(text):
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in (x.lstrip("0") for x in m[0].split("."))):
            yield "ip", *m.span()
    for kind, pattern, least, most in (("card", _CARD, 14, 19), ("phone", _PHONE, 10, 15)):
        for m in pattern.finditer(text):
            digits = _NOT_DIGIT.sub("", m[0])
            if least <= len(digits) <= most and (kind == "phone" or _luhn(digits)):
                yield kind, *m.span()


def _traits(text: str, kind: str, start: int, end: int, strict: bool) -> str:
    """Votes of the labelers (1 for, 0 against, - abstains), then the span's shape."""
    value = text[start:end]
    digits = _NOT_DIGIT.sub("", value[:80])
    near = text[max(0, start - 40) : start].lower()
    if kind == "email":
        listed = re.split(r"[^A-Za-z]+", value[-12:].lower())[-1] in TOP_DOMAINS
    elif kind == "ip":
        listed = not value.startswith(("0.", "127.", "255."))
    else:
        listed = digits.startswith(CALLING_CODES if kind == "phone" else CARD_PREFIXES)
    context = "1" if _FOR[kind].search(near) else "0" if _AGAINST.search(near) else "-"
    whole = not text[end : end + 1].isalnum() and not text[max(0, start - 1) : start].isalnum()
    checked = {"email": "-", "ip": "-", "card": "1" if _luhn(digits) else "0", "phone": "1" if 10 <= len(digits) <= 15 else "0"}[kind]
    return f"{int(strict)}{int(listed)}{context}{int(whole)}{checked}{min(len(digits), 19) // 2:x}{int(' ' in value)}{int('-' in value)}"


def _spans(texts: pa.Array) -> pa.StructArray:
    found = []
    for text in texts.to_pylist():
        spans = []
        if text and _ANY.search(text):
            strict = sorted((s, e, k) for k, s, e in _strict(text))
            spans = [(s, e, k, True) for s, e, k in strict]
            loose = sorted((*m.span(), kind) for kind, pattern in _LOOSE for m in pattern.finditer(text))
            taken, at, free = strict, 0, 0
            for start, end, kind in loose:  # only where nothing else was found
                while at < len(taken) and taken[at][1] <= start:
                    at += 1
                if start >= free and (at == len(taken) or taken[at][0] >= end):
                    spans.append((start, end, kind, False))
                    free = end
        found.append(
            sorted(
                ({"start": s, "order": KINDS.index(k), "kind": k, "end": e, "strict": x, "traits": _traits(text, k, s, e, x)} for s, e, k, x in spans),
                key=lambda r: (r["start"], r["order"]),
            )
        )
    fields = [("start", pa.int64()), ("order", pa.int32()), ("kind", pa.string()), ("end", pa.int64()), ("strict", pa.bool_()), ("traits", pa.string())]
    return pa.StructArray.from_arrays([pa.array(found, pa.list_(pa.struct(fields)))], ["spans"])


def candidates(documents: DataFrame, keep: Sequence[str] | None = None, text_column: str = "text") -> DataFrame:
    """(row, found): the document's columns and its candidate spans, with votes and shape in ``traits``.

    Starts and ends count characters, the end exclusive.  Null and empty texts have no spans.
    """
    return annotate(documents, text_column, _spans, _SPANS, keep)


def reliabilities(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation over rows of votes (1, 0, or -1 to abstain) with their counts.

    Returns each row's probability to be personal data, and each labeler's rate of votes for
    spans that are and that are not.
    """
    cast, said_yes = votes >= 0, votes == 1
    rates, prior = np.array([[0.8], [0.2]]) * np.ones(votes.shape[1]), 0.5
    for _ in range(rounds):
        logs = [np.where(cast, np.log(np.where(said_yes, r, 1 - r)), 0).sum(axis=1) for r in rates]
        odds = np.clip(logs[1] - logs[0] + np.log((1 - prior) / prior), -500, 500)
        true = 1 / (1 + np.exp(odds))
        prior = ((true * counts).sum() + 1) / (counts.sum() + 2)
        for k, share in enumerate((true, 1 - true)):
            weight = (share * counts)[:, None]
            # One imagined vote in line with the start keeps rates inside (0, 1).
            rates[k] = ((weight * said_yes).sum(axis=0) + (0.8, 0.2)[k]) / ((weight * cast).sum(axis=0) + 1)
    return true, rates


def _fitted(features: np.ndarray, true: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Probabilities by logistic regression on soft labels, by Newton's method."""
    weights = np.zeros(features.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (counts * (true - p)) - weights
        curve = (features.T * (counts * p * (1 - p))) @ features + np.eye(len(weights))
        weights += np.linalg.solve(curve, slope)
    return 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))


def train(found: DataFrame) -> list[str]:
    """Which combinations of kind and traits the trained classifier takes for personal data.

    Spark counts the combinations over all candidate spans; there are at most some thousands, however many spans.
    """
    spans = found.select(F.explode("found.spans").alias("span"))
    table = spans.groupBy("span.kind", "span.traits").count().orderBy("kind", "traits").toPandas()
    accepted = []
    for kind, rows in table.groupby("kind"):
        traits, counts = rows["traits"].tolist(), rows["count"].to_numpy(float)
        votes = np.array([[-1 if c == "-" else int(c) for c in t[:5]] for t in traits])
        true, _ = reliabilities(votes, counts)
        symbols = sorted({(i, c) for t in traits for i, c in enumerate(t)})
        features = np.array([[1.0, *(t[i] == c for i, c in symbols)] for t in traits])
        accepted += [f"{kind} {t}" for t, p in zip(traits, _fitted(features, true, counts)) if p > 0.5]
    return accepted


def personal_spans(accepted: list[str], spans: str = "found.spans") -> Column:
    """The spans that stay: all strict ones, and the others that the classifier accepts."""
    listed = F.array(*map(F.lit, accepted)) if accepted else F.array().cast("array<string>")
    return F.filter(spans, lambda s: s["strict"] | F.array_contains(listed, F.concat_ws(" ", s["kind"], s["traits"])))


def redacted(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets; overlapping ones by the first."""
    start = F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("upto"))

    def replace(done: Column, s: Column) -> Column:
        upto = done["upto"]
        kept = F.concat(done["text"], F.substring(text, upto + 1, s["start"] - upto), F.lit("<"), s["kind"], F.lit(">"))
        return F.struct(
            F.when(s["start"] >= upto, kept).otherwise(done["text"]).alias("text"), F.greatest(upto, s["end"]).alias("upto")
        )

    done = F.aggregate(spans, start, replace, lambda d: F.concat(d["text"], F.substring(text, d["upto"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, done).otherwise(text)
