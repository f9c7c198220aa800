"""Announce each bait as soon as all its registered runs have landed."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from interactome.functions import strip_space
from interactome.operators.design import latest_registration
from interactome.streaming.report_stream import report_stream


def _distinct_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each run of a batch once, with its earliest landing time."""
    for batch in batches:
        yield from pa.table(batch).group_by("run").aggregate([("landed", "min")]).select(["run", "landed_min"]).rename_columns(["run", "landed"]).to_batches()


def _count_runs(key: tuple, rows: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Keep when each run of a bait first landed; give the bait's row when the last one has, and never again."""
    bait, n_runs = key
    runs, times, announced = state.get if state.exists else ([], [], False)
    if announced:
        return
    first = dict(zip(runs, times))
    for frame in rows:
        for run, landed in zip(frame["run"], frame["landed"]):
            first[run] = min(int(landed), first.get(run, int(landed)))
    if len(first) == n_runs:
        yield pd.DataFrame({"bait": [bait], "n_runs": [n_runs], "completed": [max(first.values())]})
        state.update(([], [], True))
    else:
        state.update((list(first), list(first.values()), False))


def completed_baits(rows: DataFrame, design: DataFrame) -> DataFrame:
    """From a stream of report rows: bait, n_runs and completed_at of every bait whose registered runs have all landed.

    A run belongs to the bait it was last registered with, surrounding white space removed.  ``completed_at`` is the landing
    time with which the last of the runs first appeared.  The state is a bait's landed runs until it is complete, then a flag,
    so later exports of a run change nothing.  The design is read when the stream starts.
    """
    registered = latest_registration(design).where("run IS NOT NULL").select("run", strip_space("bait").alias("bait"))
    registered = registered.join(registered.groupBy("bait").agg(F.count("*").alias("n_runs")), "bait")
    landed = rows.where("run IS NOT NULL").select("run", F.unix_micros("landed_at").alias("landed")).mapInArrow(_distinct_runs, "run string, landed long")
    complete = landed.join(registered, "run").groupBy("bait", "n_runs").applyInPandasWithState(
        _count_runs, "bait string, n_runs long, completed long", "runs array<string>, times array<long>, announced boolean", "append", GroupStateTimeout.NoTimeout
    )
    return complete.select("bait", "n_runs", F.timestamp_micros("completed").alias("completed_at"))


def start_completed_baits(
    spark: SparkSession, landing: str, design: DataFrame, target: str, checkpoint: str, available_now: bool = True, files_per_trigger: int | None = None
) -> StreamingQuery:
    """Append each completed bait once to the Parquet table at ``target``, as report files land in ``landing``.

    The file sink and the state share one checkpoint, so after a restart no bait is repeated or lost.
    """
    found = completed_baits(report_stream(spark, landing, files_per_trigger=files_per_trigger), design)
    return (
        found.writeStream.outputMode("append")
        .format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(**({"availableNow": True} if available_now else {"processingTime": "10 seconds"}))
        .start(target)
    )
