"""Add columns that a NumPy or Python function computes from a text column."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from interactome.llm.words import SLICE_BYTES, slices


def annotate(
    documents: DataFrame,
    text_column: str,
    compute: Callable[[pa.Array], pa.StructArray],
    schema: str,
    keep: Sequence[str] | None = None,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Rows with two structs: ``row``, the document's columns, and ``found``, what ``compute`` returns.

    ``compute`` gets a slice of the texts, about ``max_bytes`` of them or one longer text, and returns a struct
    with the fields of ``schema``.  ``keep`` names the columns to pass on; all by default.  As both parts are
    structs, no column name can clash with another.
    """
    kept = documents.select(*[F.col(f"`{c}`") for c in (documents.columns if keep is None else keep)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "text", max_bytes):
            yield pa.RecordBatch.from_arrays([piece["row"], compute(piece["text"])], ["row", "found"])

    packed = documents.select(F.struct(*[F.col(f"`{c}`") for c in kept.columns]).alias("row"), F.col(text_column).cast("string").alias("text"))
    found = T.StructType([T.StructField("row", kept.schema), T.StructField("found", T._parse_datatype_string(schema))])
    return packed.mapInArrow(run, found)


def rows(annotated: DataFrame, *more: Column) -> DataFrame:
    """The documents' own columns again, and ``more``."""
    return annotated.select("row.*", *more)
