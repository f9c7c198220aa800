"""The most frequent keys of a table of counts, in a bounded number."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def most_frequent(counts: DataFrame, limit: int) -> pa.Table:
    """The rows of a stored table with the highest ``n``, at most ``limit`` of them.

    Rows are taken by steps of ``n`` that a first scan counts, so no sort over all is needed, and rows of
    nearly the same count stay or go together.
    """
    level = F.floor(F.log2("n") * 8)
    total, least = 0, None
    for row in counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        total += row["count"]
        if total > limit:
            break
        least = row["level"]
    return (counts.where(level >= least) if least is not None else counts.limit(0)).toArrow()
