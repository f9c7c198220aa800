"""Distributed helpers for ordered numbering and dense products.

Both avoid the two classic single-task traps: a window without a partition
key (every row in one task) and a plain cartesian product.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from interactome.sources.tables import materialize


def number_rows(df: DataFrame, order: Sequence[Column | str], column: str = "line_no", start: int = 1) -> DataFrame:
    """Add consecutive numbers ``start, start+1, ...`` following ``order``.

    The rows are range-partitioned and sorted within partitions; each row's
    number is its partition's offset (a running sum over one count per
    partition) plus its place inside the partition.  The tagged rows are
    written once as a table first, so the partition ids that the offsets
    refer to are stored values and the lineage is cut.  ``order`` must be a
    total order.
    """
    tagged = materialize(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id()),
        "numbered",
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = F.col("_mid") - F.shiftleft(F.col("_part").cast("long"), 33)
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(column, (F.col("_offset") + within + F.lit(start)).cast("long"))
        .drop("_part", "_mid", "_offset")
    )


def dense_product(left: DataFrame, right: DataFrame, blocks: int | None = None) -> DataFrame:
    """Every combination of a ``left`` row and a ``right`` row, as an equi-join.

    ``right`` rows are hashed into ``blocks`` buckets and each ``left`` row is
    repeated once per bucket, so the pairs are spread evenly over the join's
    tasks.  When ``right`` is small, adaptive execution turns the join into a
    broadcast by its measured size.  Use only where the full product is the
    requested output (a dense matrix), never as a step towards a smaller one.
    """
    if blocks is None:
        blocks = max(1, int(left.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    repeated = left.withColumn("_block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    hashed = right.withColumn("_block", F.pmod(F.xxhash64(*right.columns), F.lit(blocks)).cast("int"))
    return repeated.join(hashed, "_block").drop("_block")
