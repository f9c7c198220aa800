"""Learned operators on held-out rows, pages, and every operator on odd and empty tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from interactome.llm import decontamination, html_text, language_id, language_model, mixing, pii, quality_rules, url_filter
from interactome.llm.ngram_join import ngram_components
from interactome.llm.substring_dedup import repeated_passages
from tests.llm.texts import documents, prose

RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "com/"))


def test_languages_on_held_out_texts(spark):
    langs = ("en", "de", "fr")
    docs = documents(spark, [(i, prose(i, 12, langs[i % 3]), langs[i % 3], None, None, "", "", 0) for i in range(90)])
    found = language_id.identify(docs, language_id.train(docs.where("doc_id < 60"))).where("row.doc_id >= 60")
    assert found.where("found.lang = row.lang AND found.score > 0.5").count() == 30


def test_urls(spark):
    urls = ["http://Example.ORG/es/1", "https://a.b.org/x?q=1", "http://shop.com", "http://shop.com/a#b", "no scheme", None, *(f"http://s{i}.{t}/p/{i}?x={i}" for i in range(40) for t in ("org", "com", "net"))]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: r for r in url_filter.judge_urls(pages, RULES).collect()}
    assert [(got[i].host, got[i].path, got[i].rule) for i in range(6)] == [
        ("example.org", "/es/1", "example.org/es/"), ("a.b.org", "/x", "org/"), ("shop.com", "", None), ("shop.com", "/a", "com/"), ("", "", None), ("", "", None),
    ]
    assert got[0].verdict == "block" and got[1].verdict == "allow" and {r.verdict for r in got.values()} == {"allow", "block"}


def test_page_text():
    prose_block = "the cat of the house and the dog " * 4
    page = f"""<html><head><title>t</title></head><body><nav>menu</nav><div class="cookie-notice">ok?</div>
      <article><h1>A &amp; B</h1><p>short<br>line</p><p>{prose_block}</p><script>"</p>"</script></article>
      <div id="comments"><p>{prose_block}</p></div><footer>f</footer>"""
    assert html_text.main_text(page) == f"A & B\n\nshort line\n\n{prose_block.strip()}"
    assert html_text.main_text(None) == html_text.main_text("<p") == ""


def test_page_text_without_article_elements():
    prose_block = ("the cat of the house and the dog " * 4).strip()
    assert html_text.main_text(f"<body><nav>menu</nav><p>First.</p><p>{prose_block}</p><p>Last.</p></body>") == f"First.\n\n{prose_block}\n\nLast."
    assert html_text.main_text("<body><nav>menu</nav><p>One.</p><p>Two.</p></body>") == "One.\n\nTwo."


@pytest.mark.parametrize("content", [None, []], ids=["odd", "empty"])
def test_every_operator_takes_odd_and_empty_tables(spark, content):
    docs = documents(spark, content)
    n = docs.count()
    items = spark.createDataFrame([], "item_id long, text string")
    pages = docs.select(F.col("doc_id").alias("page_id"), F.col("text").alias("url"), F.col("text").alias("html"))
    assert ngram_components(docs).count() == n
    assert quality_rules.measured(docs).count() == n
    assert decontamination.find_passages(docs, items).count() == n
    assert language_id.identify(docs, language_id.train(docs)).count() == n
    assert language_model.score_documents(docs, F.lit(True)).count() == n
    assert url_filter.judge_urls(pages, RULES).count() == n
    assert html_text.extract_text(pages).count() == n
    assert repeated_passages(docs).count() <= n
    assert pii.train(pii.candidates(docs)) is not None
    assert mixing.mix_documents(docs).columns == docs.columns


@pytest.mark.parametrize("content", [None, []], ids=["odd", "empty"])
def test_pipeline(spark, scratch, content):
    documents(spark, content).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, prose(4, 58, "de"))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    mixed = corpus_pipeline.run(spark, scratch)
    kept = {r.doc_id for r in mixed.select("doc_id").distinct().collect()}
    assert mixed.columns == documents(spark, []).columns
    assert not kept & {4, 31, 32, 36, 37, 38, 42} and bool(kept) == (content is None)


def test_pipeline_drops_copies_with_added_text(spark, scratch):
    text = prose(21, 100)
    docs = documents(spark, [(i, t, "en", None, None, "", "", 0) for i, t in enumerate((text, f"{text} {prose(22, 15)}", prose(23, 100)))])
    assert {r.doc_id for r in corpus_pipeline.join_similar(spark, docs, scratch).collect()} == {0, 2}


def test_signs_are_no_letters(spark):
    docs = documents(spark, [(i, t, "en" if i < 2 else None, None, None, "", "", 0) for i, t in enumerate(["the house", "a b c", "½ ² Ⅷ _ 12", "½ é"])])
    found = {r.doc_id: r.lang for r in language_id.identify(docs, language_id.train(docs)).select("row.doc_id", "found.lang").collect()}
    assert found == {0: "en", 1: "en", 2: "und", 3: "en"}


def test_pipeline_keeps_documents_without_labels(spark, scratch):
    docs = documents(spark, [(i, t, None, None, None, "", "", 0) for i, t in enumerate([prose(1, 50), prose(2, 50, "de"), "12 34", None, ""])])
    assert sorted(r.doc_id for r in corpus_pipeline.identify_languages(spark, docs, scratch).collect()) == [0, 1]


def test_pipeline_writes_the_language_found(spark, scratch):
    langs = ("en", "de", "fr")
    docs = documents(spark, [(i, prose(i, 40, langs[i % 3]), "de" if i == 0 else None if i == 1 else langs[i % 3], None, None, "", "", 0) for i in range(60)])
    found = {r.doc_id: r.lang for r in corpus_pipeline.identify_languages(spark, docs, scratch).collect()}
    assert found == {i: langs[i % 3] for i in range(60)}


def test_pipeline_judges_rows_and_not_ids(spark, scratch):
    a, b = prose(31, 80), prose(32, 80)
    content = [(5, a), (5, a), (5, b), (7, a + " end"), (None, b), (None, None), (None, None), (9, "")]
    docs = documents(spark, [(i, t, "en", None, None, "", "", 0) for i, t in content])
    kept = [(r.doc_id, r.text) for r in corpus_pipeline.join_similar(spark, docs, scratch).collect()]
    assert sorted(kept, key=str) == sorted([(5, a), (5, b), (None, None), (None, None), (9, "")], key=str)


def test_benchmark_passages_of_one_repeated_word(spark):
    docs = documents(spark, [(i, t, "en", None, None, "", "", 0) for i, t in enumerate(["7 " * 6000, "x " + "7 " * 9 + "x", "x " + "7 " * 12 + "x"])])
    items = spark.createDataFrame([(1, "7 " * 300), (2, "7 " * 10 + "8")], "item_id long, text string")
    found = {r.doc_id: (r.n, r["items"]) for r in decontamination.find_passages(docs, items).selectExpr("row.doc_id", "size(found.hits) n", "found.items").collect()}
    assert found == {0: (6000, ["1", "2"]), 1: (0, []), 2: (12, ["1", "2"])}
