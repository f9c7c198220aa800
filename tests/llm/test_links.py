"""Links between texts: few of them for large groups, the same ones however texts are compared."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from interactome.llm import blocks, components
from interactome.llm.components import connected_components


def test_short_texts_compared_together_get_the_same_roots(monkeypatch):
    # Invented texts: each block has edited copies of one text.
    random.seed(5)
    rows = []
    for block in range(200):
        base = [f"w{random.randrange(500)}" for _ in range(50)]
        for _ in range(random.randrange(1, 12)):
            words = list(base)
            for _ in range(random.randrange(4)):
                words[random.randrange(50)] = "changed"
            rows.append((block, len(rows), " ".join(words)))
    batch = pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["block", "id", "text"])
    together = blocks._links(batch, 80, 5)
    monkeypatch.setattr(blocks, "SHORT_SHINGLES", 0)
    assert len(together) > 100
    assert together.equals(blocks._links(batch, 80, 5))


def test_each_step_of_components_has_fewer_links(spark, monkeypatch):
    stored = []

    def counted(df, name):
        table = materialize(df, name)
        if name == "links":
            stored.append(table.count())
        return table

    materialize = components.materialize
    monkeypatch.setattr(components, "materialize", counted)
    chain = spark.range(2000).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = np.array(connected_components(chain).collect())
    assert len(found) == 2001 and not found[:, 1].any()
    assert sum(stored) < 3 * stored[0]
