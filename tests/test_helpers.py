"""Distributed numbering, dense products and the latest-export store."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from interactome.operators.indexing import dense_product, number_rows
from interactome.sources.tables import SHUFFLE_CLEANUP, materialize


def test_number_rows_is_consecutive_in_order(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).cast("string").alias("k")).repartition(13)
    rows = number_rows(df, ["k"], "n", 4).collect()
    by_n = sorted(rows, key=lambda r: r.n)
    assert [r.n for r in by_n] == list(range(4, 4 + 5000))
    assert [r.k for r in by_n] == sorted(r.k for r in rows)


def test_dense_product_pairs_every_row_once(spark):
    left = spark.createDataFrame([(f"p{i}",) for i in range(37)], "prey string")
    right = spark.createDataFrame([(f"r{i}",) for i in range(11)], "run string")
    pairs = dense_product(left, right, blocks=5).collect()
    assert len(pairs) == 37 * 11
    assert len({(r.prey, r.run) for r in pairs}) == 37 * 11


ROWS = "source_file string, landed_at timestamp, run string, accessions string, mol_weight string, quantity string"


def _rows(spark, items):
    return spark.createDataFrame(items, ROWS)


def test_spread_only_touches_narrow_scans(spark, scratch):
    from interactome.sources.tables import spread

    cores = spark.sparkContext.defaultParallelism
    narrow = spark.range(100).coalesce(1)
    assert spread(narrow).rdd.getNumPartitions() == cores
    wide = spark.range(1000).repartition(cores * 2)
    assert spread(wide) is wide


def test_stored_tables_leave_the_session_as_it_was(spark):
    counts = spark.range(100).groupBy((F.col("id") % 7).alias("k")).count()
    for value in (None, "false", "true"):
        if value:
            spark.conf.set(SHUFFLE_CLEANUP, value)
        assert sorted(materialize(counts, "counts").collect()) == sorted(counts.collect())
        assert spark.conf.get(SHUFFLE_CLEANUP, None) == value
    spark.conf.unset(SHUFFLE_CLEANUP)
