"""Streaming jobs over hand-written landing folders, stopped and restarted."""

from __future__ import annotations

import os

from interactome.streaming import score_stream

SCORE_HEADER = "Bait\tPrey\tPreyGene\tAbundance\tReproducibility\tSpecificity\tScore\n"
REPORT_HEADER = "R.FileName\tPG.ProteinAccessions\tPG.MolecularWeight\tPEP.MS1Quantity\tPG.AvLog2Quantity\tPG.Genes\tEG.PrecursorId\n"


def _land(folder, name, text, mtime):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    os.utime(path, (mtime, mtime))


def test_hit_pairs_survive_restarts_and_rescores(spark, scratch):
    landing, target, checkpoint = (os.path.join(scratch, n) for n in ("in", "pairs", "ck"))
    # Invented scorer results arriving in three files.
    _land(landing, "1.tsv", SCORE_HEADER + "A\tp1\tg\t1\t1\t1\t0.9\nA\tp2\tg\t1\t1\t1\t0.5\n", 1_000)
    score_stream.start_hit_pairs(spark, landing, target, checkpoint).awaitTermination()
    _land(landing, "2.tsv", SCORE_HEADER + "A \tp1\tg\t1\t1\t1\t0.1\nB\tp1\tg\t1\t1\t1\t0.75\n", 2_000)
    _land(landing, "3.tsv", SCORE_HEADER + "A\tp2\tg\t1\t1\t1\tNaN\nB\tp1\tg\t1\t1\t1\t0.99\n", 3_000)
    score_stream.start_hit_pairs(spark, landing, target, checkpoint).awaitTermination()
    # A restart with nothing new changes nothing.
    score_stream.start_hit_pairs(spark, landing, target, checkpoint).awaitTermination()
    rows = sorted(tuple(r) for r in spark.read.parquet(target).select("bait", "prey").collect())
    assert rows == [("A", "p1"), ("B", "p1")]


def test_intersections_are_revised(spark, scratch):
    landing, target, checkpoint = (os.path.join(scratch, n) for n in ("in", "counts", "ck"))
    _land(landing, "1.tsv", SCORE_HEADER + "A\tp1\tg\t1\t1\t1\t0.9\nA\tp2\tg\t1\t1\t1\t0.9\n", 1_000)
    score_stream.start_exclusive_intersections(spark, landing, target, checkpoint).awaitTermination()
    assert sorted(tuple(r) for r in spark.read.parquet(target).collect()) == [("A", 1, 2)]
    _land(landing, "2.tsv", SCORE_HEADER + "B\tp1\tg\t1\t1\t1\t0.8\n", 2_000)
    score_stream.start_exclusive_intersections(spark, landing, target, checkpoint).awaitTermination()
    assert sorted(tuple(r) for r in spark.read.parquet(target).collect()) == [("A", 1, 1), ("A&B", 2, 1)]
