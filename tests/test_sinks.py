"""The single matrix file: its lines travel compressed and arrive whole and in order."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from interactome.sources.sinks import UNPACKED, pack_lines, write_lines


def test_sparse_lines_reach_the_writing_task_small(spark):
    lines = spark.range(50).select(F.col("id").alias("line_no"), F.concat(F.col("id").cast("string"), F.repeat(F.lit("\t0.0"), 5000)).alias("line"))
    packed = pack_lines(lines).agg(F.sum("size"), F.sum(F.octet_length("packed"))).first()
    assert packed[0] > 50 * 20_000 and packed[1] < packed[0] / 50


def test_single_file_holds_every_line_in_order(spark, scratch):
    # Together more text than is unpacked at a time, with an empty line, a null and characters of several bytes.
    texts = ["é\tß\t" + str(i) * 2000 for i in range(UNPACKED // 2000)] + ["", None, "last"]
    lines = spark.createDataFrame(list(enumerate(texts)), "line_no long, line string").repartition(5)
    write_lines(lines, os.path.join(scratch, "file"))
    (part,) = glob.glob(os.path.join(scratch, "file", "part-*"))
    with open(part, encoding="utf-8") as f:
        assert f.read() == "".join((t or "") + "\n" for t in texts)


def test_lines_of_long_numbers_shrink_by_a_third(spark):
    # One measured run in ten, with all the digits that normalised values have.
    cells = F.transform(F.sequence(F.lit(1), F.lit(5000)), lambda i: F.when(i % 10 == 0, (F.abs(F.xxhash64("id", i)) / 1e13).cast("string")).otherwise("0.0"))
    lines = spark.range(20).select(F.col("id").alias("line_no"), F.array_join(cells, "\t").alias("line"))
    size, packed = pack_lines(lines).agg(F.sum("size"), F.sum(F.octet_length("packed"))).first()
    assert packed < 11 * 20 * 500 < size / 3
