"""Operators on built tables against plain Python that follows the definitions word by word."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from interactome.llm import decontamination, language_model, mixing, pii, quality_rules
from interactome.llm.components import connected_components
from interactome.llm.ngram_join import ngram_components
from interactome.llm.substring_dedup import repeated_passages
from tests.llm.texts import documents, prose, rows

WORD = re.compile(r"[^ \t-\r]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def _least_linked(sets: dict[int, set], linked) -> dict[int, int]:
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and linked(sets[a], sets[b]):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {i: find(i) for i in sets}


def test_ngram_join(spark):
    sets = {}
    for i, text, *_ in rows():
        words = WORD.findall((text or "").translate(LOWER))
        sets[i] = set(zip(*(words[k:] for k in range(3)))) if len(words) > 2 else {tuple(words)} if words else set()
    want = _least_linked(sets, lambda a, b: a and 100 * len(a & b) >= 90 * len(a | b))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_components(documents(spark)).collect()}
    assert got == {i: (len(s), want[i]) for i, s in sets.items()}
    assert len(set(want.values())) < len(want)


def test_components_do_not_depend_on_how_often_the_links_are_computed(spark):
    chain = spark.range(60).select((F.col("id") * 2).alias("x"), (F.col("id") * 2 + 2).alias("y"), (F.rand() < 0.5).alias("turned"))
    links = chain.select(F.when(F.col("turned"), F.col("x")).otherwise(F.col("y")).alias("a"), F.when(F.col("turned"), F.col("y")).otherwise(F.col("x")).alias("b"))
    found = connected_components(links).collect()
    assert len(found) == 61 and {r.component for r in found} == {0}


def test_quality_counts(spark):
    got = {r.doc_id: r for r in quality_rules.measured(documents(spark)).withColumn("kept", quality_rules.passes()).collect()}
    for i, text, *_ in rows():
        words = WORD.findall(text or "")
        windows = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
        covered = {j for k in range(len(words) - 7) if windows[tuple(words[k : k + 8])] > 1 for j in range(k, k + 8)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
        assert r.kept or not words or i >= 30


def test_benchmark_passages(spark, monkeypatch):
    letters = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
    text = rows()[4][1]
    items = [("q1", " ".join(text.split()[8:25])), ("q2", "a, B!"), ("q3", None), ("q4", "?"), (None, prose(9, 14)), ("q5", "never seen " * 9)]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    for block_bytes in (1 << 20, 90):  # one scan, then several
        monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
        found = decontamination.find_passages(documents(spark), benchmark, keep=["doc_id"]).select("row.doc_id", "found.*").collect()
        for r in found:
            source = rows()[r.doc_id][1] or ""
            words, hit, names = letters.findall(source.translate(LOWER)), set(), set()
            for name, item in items:
                wanted = letters.findall((item or "").translate(LOWER))
                n = min(len(wanted), 10)
                for k in range(len(words) - n + 1 if n else 0):
                    if any(words[k : k + n] == wanted[j : j + n] for j in range(len(wanted) - n + 1)):
                        hit.update(range(k, k + n))
                        names.add(name)
            assert (r.n_words, len(r.hits), r.items) == (len(words), len(hit), sorted(names - {None}))
            assert [source[h.start : h.end].translate(LOWER) for h in r.hits] == [words[k] for k in sorted(hit)]


def test_word_counts_and_likelihood(spark):
    scored = {r.doc_id: r for r in language_model.score_documents(documents(spark), F.col("doc_id") % 5 != 1).collect()}
    texts = {i: [*WORD.findall((t or "").translate(LOWER)), "\n"] for i, t, *_ in rows()}
    counts = Counter(w for i, words in texts.items() if i % 5 != 1 for w in words)
    total = sum(counts.values())
    for i, words in texts.items():
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words)
        r = scored[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert r.base_score == pytest.approx(base) and -math.inf < r.score < 0


def test_mixture(spark):
    sized = documents(spark).select(F.col("doc_id").alias("id"), "source", mixing.word_count("text").alias("size"))
    mixed = mixing.repetitions(sized, mixing.mixing_plan(sized)).toPandas()
    sizes = mixed.fillna({"source": "~"}).groupby("source")["size"].sum().sort_index()
    weights = dict(zip(sizes.index, [1, 2, 3, 1, 2]))
    targets, open_ = {}, set(sizes.index)
    while open_:  # clamp and reshare in turns
        left = sizes.sum() - sum(targets.values())
        share = {s: left * weights[s] / sum(weights[o] for o in open_) for s in open_}
        full = {s for s in open_ if share[s] > 3 * sizes[s]}
        targets |= {s: 3 * sizes[s] for s in full} or share
        open_ -= full or open_
    assert mixed["repeats"].between(0, 3).all()
    for source, part in mixed.fillna({"source": "~"}).groupby("source"):
        assert part["target"].iloc[0] == pytest.approx(targets[source])
        # Whole documents are drawn, so half of the largest one can be missing or too much.
        assert abs((part["size"] * part["repeats"]).sum() - targets[source]) <= part["size"].max() / 2


def test_personal_data(spark):
    # Numbers and addresses are made up.
    text = "Ö mail a.b@c.example.org or +1 (743) 555-3824, from 10.0.0.256 and 10.0.0.25; card 4111 1111 1111 1111. " + "9" * 50_000
    docs = documents(spark, [(1, text, None, None, None, "", "", 0), (2, None, None, None, None, "", "", 0)])
    found = pii.candidates(docs)
    spans = pii.personal_spans(pii.train(found))
    got = {r[0]: (r[1], r[2]) for r in found.select("row.doc_id", spans, pii.redacted(F.col("row.text"), spans)).collect()}
    assert [(s.kind, text[s.start : s.end]) for s in got[1][0]] == [
        ("email", "a.b@c.example.org"), ("phone", "+1 (743) 555-3824"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"),
    ]
    assert got[1][1].startswith("Ö mail <email> or <phone>, from 10.0.0.256 and <ip>; card <card>. 999")
    assert got[2] == ([], None)


def test_repeated_passages(spark):
    shared = prose(99, 60).replace("\n", " ")
    content = [(i, f"{prose(200 + i, 4 + 9 * i)} end. {shared}" if i < 4 else prose(300 + i, 200), None, None, None, "", "", 0) for i in range(8)]
    got = {r.doc_id: r for r in repeated_passages(documents(spark, content)).collect()}
    assert set(got) == {0, 1, 2, 3}
    assert got[0].n_removed == 0 and all(got[i].n_removed > 0 for i in (1, 2, 3))
    assert all(content[i][1][p.start : p.end] in content[0][1] for i in got for p in got[i].passages)


def test_edited_passages_inside_paragraphs(spark):
    content = []
    for i in range(20):
        words = prose(500 + i, 54).replace("\n", " ").split()
        edited = [*words[:29], "changed", *words[30:]]
        for k, copy in enumerate((words, edited)):
            text = f"{prose(600 + 2 * i + k, 20)} end. {' '.join(copy)} {prose(700 + 2 * i + k, 20)}"
            content.append((2 * i + k, text, None, None, None, "", "", 0))
    got = {r.doc_id: r.n_removed for r in repeated_passages(documents(spark, content)).collect()}
    assert set(got) == set(range(40)) and all((n > 0) == (i % 2 == 1) for i, n in got.items())


def test_edited_passages_in_mid_sentence(spark):
    content = []
    for i in range(30):
        words = re.sub("[.\n]", " ", prose(1000 + i, 80)).split()[:80]
        edited = [*words[:40], "changed", *words[41:]]
        for k, copy in enumerate((words, edited)):
            around = [re.sub("[.\n]", " ", prose(1100 + 4 * i + 2 * k + side, 30)) for side in (0, 1)]
            content.append((2 * i + k, f"{around[0]} {' '.join(copy)} {around[1]}", None, None, None, "", "", 0))
    removed = {r.doc_id for r in repeated_passages(documents(spark, content)).collect() if r.n_removed}
    assert removed <= set(range(1, 60, 2)) and len(removed) >= 27


def test_passages_that_start_in_mid_sentence_and_cross_lines(spark):
    content = []
    for i in range(20):
        words = re.sub("[.\n]", " ", prose(800 + i, 52)).split()
        for k, copy in enumerate((" ".join(words), "\n".join(" ".join(words[j : j + 7]) for j in range(0, 52, 7)))):
            text = f"{prose(900 + 2 * i + k, 20)} left{k} {copy} right{k} {prose(950 + 2 * i + k, 20)}"
            content.append((2 * i + k, text, None, None, None, "", "", 0))
    got = {r.doc_id: r.passages for r in repeated_passages(documents(spark, content)).collect()}
    for i, text, *_ in content:
        assert [(len(text[p.start : p.end].split()), p.first_id) for p in got[i]] == [(52, i - i % 2)]
