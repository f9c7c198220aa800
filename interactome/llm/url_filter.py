"""Allow or block URLs by listed rules and, beyond them, by boosted trees on the URL's form.

The rules settle the URLs that they name, and these URLs are also the labelled examples: trees
learn from their length, depth, digits, entropy, parameters and suffix how to judge the rest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from interactome.sources.tables import materialize

#: Labelled URLs that the trees are fitted on, at most; taken by a hash of the URL.
TRAINING_URLS = 20_000
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

FEATURES = {
    "url_length": "char_length(url)",
    "host_length": "char_length(host)",
    "host_labels": "size(split(host, '[.]'))",
    "hyphens": "char_length(host) - char_length(replace(host, '-', ''))",
    "depth": "size(filter(split(path, '/'), x -> x <> ''))",
    "digit_ratio": "char_length(regexp_replace(url, '[^0-9]', '')) / greatest(char_length(url), 1)",
    "entropy": """aggregate(array_distinct(split(url, '')), 0D, (s, c) -> s - CASE WHEN c = '' THEN 0D ELSE
        (char_length(url) - char_length(replace(url, c, ''))) / char_length(url)
        * log2((char_length(url) - char_length(replace(url, c, ''))) / char_length(url)) END)""",
    "parameters": "CASE WHEN instr(url, '?') = 0 THEN 0 ELSE size(split(substring_index(url, '?', -1), '&')) END",
    "encrypted": "CASE WHEN url LIKE 'https:%' THEN 1 ELSE 0 END",
    "suffix_urls": "log2(1 + coalesce(suffix_urls, 0))",
    "suffix_blocked": "coalesce(suffix_blocked, 0.5)",
}


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The parts after the first ``://``: host up to ``/``, ``?`` or ``#``, path up to ``?`` or ``#``.

    A-Z are lower-cased in the host.  A null URL, or one without ``://``, has two empty parts.
    """
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    return F.translate(host, _UPPER, _LOWER), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def matched_rule(rules: Sequence[tuple[str, str]], host: Column, path: Column) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict, or nulls.

    A rule ``(verdict, "example.org/docs")`` fits the host ``example.org`` and its subdomains where
    the path starts with ``/docs``.
    """
    found, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for says, rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
        found, verdict = F.when(fits, rule).otherwise(found), F.when(fits, says).otherwise(verdict)
    return found, verdict


def judge_urls(urls: DataFrame, rules: Sequence[tuple[str, str]], id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """One row per URL: id, host, path, rule, verdict and the trees' probability of ``block``.

    The verdict is the rule's where one fits, else that of the trees.  Where the rules give examples of
    one verdict only, the trees can't be fitted and that verdict holds for all; without any
    example it is ``allow``.  Null URLs are judged as empty ones.
    """
    host, path = host_and_path(F.col("url"))
    parts = urls.select(F.col(id_column).alias("id"), F.coalesce(F.col(url_column), F.lit("")).alias("url"))
    parts = parts.withColumns({"host": host, "path": path})
    rule, verdict = matched_rule(rules, F.col("host"), F.col("path"))
    parts = parts.withColumns({"rule": rule, "ruled": verdict, "suffix": F.substring_index("host", ".", -1)})
    blocked = F.when(F.col("ruled") == "block", 1.0).when(F.col("ruled").isNotNull(), 0.0)
    suffixes = parts.groupBy("suffix").agg(
        F.count("*").alias("suffix_urls"), ((F.sum(blocked) + 1) / (F.count(blocked) + 2)).alias("suffix_blocked")
    )
    known = parts.join(materialize(suffixes, "suffixes"), "suffix", "left").withColumn("label", blocked)
    described = known.select("id", "host", "path", "rule", "ruled", "label", "url", *(F.expr(f"double({e})").alias(f"f_{n}") for n, e in FEATURES.items()))
    labelled = described.where("label IS NOT NULL").orderBy(F.xxhash64("url"), "url").limit(TRAINING_URLS)
    sample = materialize(labelled.select("label", *(f"f_{n}" for n in FEATURES)), "labelled_urls")
    verdicts = [r["label"] for r in sample.select("label").distinct().collect()]
    vectors = VectorAssembler(inputCols=[f"f_{n}" for n in FEATURES], outputCol="features")
    if len(verdicts) == 2:
        trees = GBTClassifier(maxIter=15, maxDepth=4, stepSize=0.3, seed=1).fit(vectors.transform(sample))
        judged = trees.transform(vectors.transform(described)).withColumn("block_score", vector_to_array("probability")[1])
    else:
        judged = described.withColumn("block_score", F.lit(verdicts[0] if verdicts else 0.0))
    says = F.coalesce("ruled", F.when(F.col("block_score") > 0.5, "block").otherwise("allow"))
    return judged.select(F.col("id").alias(id_column), "host", "path", "rule", says.alias("verdict"), "block_score")
