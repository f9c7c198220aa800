"""Repeated words, source comparison and packing against plain Python that follows the definitions."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from interactome.llm import packing, queries
from interactome.llm.periodic_runs import find_runs, periodic_runs
from interactome.llm.source_audit import compare_sources, sort_terms
from tests.llm.texts import documents, rows


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            end = i + period
            if end - start >= max(6, 4 * period) and not any(a <= start and end <= b for a, b, _ in found):
                found.append((start, end, period))
            i += 1
    return sorted(found, key=lambda r: (r[0], r[2]))


@settings(max_examples=150, deadline=None)
@given(st.lists(st.lists(st.tuples(st.integers(0, 3), st.integers(1, 40), st.integers(1, 90)), max_size=5), min_size=1, max_size=4))
def test_runs_in_built_texts(recipes):
    texts = []
    for recipe in recipes:
        words = []
        for seed, period, length in recipe:
            words += [(seed * 7 + i % period * (1 + seed)) % 11 for i in range(length)]
        texts.append(words)
    bounds = np.cumsum([0] + [len(t) for t in texts])
    want = [(a + o, b + o, p) for t, o in zip(texts, bounds.tolist()) for a, b, p in plain_runs(t)]
    assert periodic_runs(np.array(sum(texts, []), np.int64), bounds) == want


def test_long_periods():
    words = np.concatenate([np.arange(50_000), np.arange(90_000) % 20_011, np.arange(9)])
    assert periodic_runs(words, np.array([0, len(words)])) == [(50_000, 140_000, 20_011)]


def test_repetition_report(spark):
    content = rows() + [(100 + i, t, *[None] * 6) for i, t in enumerate(["go " * 9 + "on", "x a b a b a b a b y " + "Q q " * 5, "no break " * 5, "a b c a b c a b c a b"])]
    got = {r.doc_id: tuple(r)[1:] for r in queries.repetition_report(documents(spark, content)).collect()}
    assert len(got) == len(content)
    for i, text, *_ in content:
        words = re.findall(r"[^ \t-\r]+", text or "")
        found = plain_runs(words)
        best = max(found, key=lambda r: (Fraction(r[1] - r[0], r[2]), -r[0], -r[2]), default=None)
        kept = [w for k, w in enumerate(words) if not any(a + p <= k < b for a, b, p in found)]
        lines = "".join(f"{a},{b - a},{p}\n" for a, b, p in found)
        first = (best[0], best[1] - best[0], best[2], 1000 * (best[1] - best[0]) // best[2]) if best else (None,) * 4
        assert got[i] == (len(found), *first, *(hashlib.sha256(s.encode()).hexdigest() for s in (lines, " ".join(kept)))), text


def test_terms_sort_like_their_bytes():
    terms = ["a", "ab", "abcdefgh", "abcdefghi", "abcdefgh", "b" * 40, "b" * 41, "b" * 40, "é", "a", "abcdefghijklmnopq", "abcdefghijklmnopr"]
    raw = [t.encode() for t in terms]
    ends = np.cumsum([len(t) for t in raw])
    order, first = sort_terms(np.frombuffer(b"".join(raw), np.uint8), ends - [len(t) for t in raw], ends)
    assert order.tolist() == sorted(range(len(raw)), key=lambda i: (raw[i], i))
    assert first.tolist() == [i == 0 or raw[order[i]] != raw[order[i - 1]] for i in range(len(raw))]


def plain_comparison(content: list[tuple], least: int, top: int) -> set[tuple]:
    """The definition in whole numbers: one added billionth, five added occurrences."""
    counts, found_in, groups = Counter(), defaultdict(set), set()
    for number, (_, text, lang, source, *_) in enumerate(content):
        group = (lang or "", source or "")
        groups.add(group)
        for term in re.findall("[^\\x00-@\\[-`{-\\x7f]+", text or ""):
            term = re.sub("[A-Z]", lambda c: c[0].lower(), term)
            counts[group, term] += 1
            found_in[group[0], term].add(number)
    out = set()
    for lang in {g[0] for g in groups}:
        terms = [t for (where, t), docs in found_in.items() if where == lang and len(docs) >= least]
        sources = {s for where, s in groups if where == lang}

        def shares(chosen: set[str]) -> dict[str, int]:
            n = {t: sum(counts[(lang, s), t] for s in chosen) for t in terms}
            return {t: 1 + 10**9 * (n[t] + 5) // (sum(n.values()) + 5 * len(terms)) for t in terms}

        of = {s: shares({s}) for s in sources}
        whole = shares(sources)
        for s in sources:
            pairs = [(sum(abs(of[s][t] - of[o][t]) for t in terms), o) for o in sources - {s}]
            typical = [(of[s][t] - whole[t], t) for t in terms if counts[(lang, s), t] and of[s][t] > whole[t]]
            for part, found, limit in (("pair", pairs, None), ("term", typical, top)):
                ranked = sorted(found, key=lambda x: (-x[0], x[1].encode()))[:limit]
                out |= {(lang, s, part, item, value, i + 1) for i, (value, item) in enumerate(ranked)}
    return out


@pytest.mark.parametrize("least", [3, 1000])
def test_source_comparison(spark, least):
    content = rows() + [(i, f"Straße ÉTÉ x1y {'long' * 9}{'er' * (i % 2)}", "de", "\U0001f600" if i % 3 else "\uffee", None, None, None, 0) for i in range(9)]
    got = [tuple(r) for r in compare_sources(documents(spark, content), least, top=7).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_comparison(content, least, 7)


def test_packing_restores_every_document(spark):
    content = rows() + [(200, "it's <|endoftext|>  \n\n x　y 12345 \U0001f600", *[None] * 6)] + [(300 + i, "same text here", *[None] * 6) for i in range(500)]
    packed = packing.pack_documents(documents(spark, content), size=64).select("row.doc_id", "piece.*", "sequence_id", "offset").collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    of_document, of_sequence = defaultdict(list), defaultdict(list)
    for p in packed:
        of_document[p.doc_id].append(p)
        of_sequence[p.sequence_id].append((p.offset, p["length"]))
    for i, text, *_ in content:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        at = 0
        for p in sorted(of_document[i], key=lambda p: p.start):
            assert (p.start, p.doc_tokens, p.ids_crc32) == (at, len(ids), zlib.crc32(ids[at : at + p["length"]]))
            at += p["length"]
        assert at == len(ids)
    for pieces in of_sequence.values():
        pieces.sort()
        ends = np.cumsum([n for _, n in pieces]).tolist()
        assert [o for o, _ in pieces] == [0, *ends[:-1]] and ends[-1] <= 64
    assert sum(p["length"] for p in packed) > 0.97 * 64 * len(of_sequence)


def test_plan_size_does_not_grow_with_the_documents():
    few = packing.packing_plan({n: 1000 + n for n in range(1, 1025)})
    many = packing.packing_plan({n: 1000 * (1000 + n) for n in range(1, 1025)})
    assert len(many) < 1.2 * len(few)


def test_empty_tables(spark):
    empty = documents(spark, [])
    assert find_runs(empty).count() == compare_sources(empty).count() == packing.pack_documents(empty).count() == 0


def test_extra_columns_stay(spark):
    kept = find_runs(documents(spark)).select("row.*")
    assert kept.columns == documents(spark).columns and kept.where(F.col("found") == "clash").count() == len(rows())
