"""Writing results: one ordered text file, or a Parquet table."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

#: Text that the writing task unpacks at a time, in bytes.
UNPACKED = 1 << 22


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress each line, keeping its number and its size."""
    codec = pa.Codec("zstd")
    for batch in batches:
        texts = [line.as_buffer() if line.is_valid else pa.py_buffer(b"") for line in batch.column(1)]
        packed = pa.array([codec.compress(text, asbytes=True) for text in texts], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([text.size for text in texts], pa.int64()), packed], ["order", "size", "packed"])


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    codec = pa.Codec("zstd")
    for batch in batches:
        texts, held = [], 0
        for size, packed in zip(batch["size"].to_pylist(), batch["packed"]):
            texts.append(codec.decompress(packed.as_buffer(), size, asbytes=True))
            held += size
            if held >= UNPACKED:
                yield pa.RecordBatch.from_arrays([pa.array(texts, pa.binary()).cast(pa.string())], ["line"])
                texts, held = [], 0
        yield pa.RecordBatch.from_arrays([pa.array(texts, pa.binary()).cast(pa.string())], ["line"])


def pack_lines(lines: DataFrame, order: str = "line_no", text: str = "line") -> DataFrame:
    """The lines compressed one by one, as (order, size, packed)."""
    kind = lines.schema[order].dataType
    packed = StructType([StructField("order", kind), StructField("size", LongType()), StructField("packed", BinaryType())])
    return lines.select(order, text).mapInArrow(_pack, packed)


def write_lines(
    lines: DataFrame, target: str, order: str = "line_no", text: str = "line", single_file: bool = True
) -> None:
    """Write ``lines`` as text in ``order``, replacing ``target``.

    With ``single_file`` the finished lines pass through one writing task into
    one file.  They reach it compressed, since it has to hold them all to sort them, and a
    matrix is mostly zeros.  Without it the lines are range-partitioned by ``order`` and
    written by many tasks; the part files, taken in name order, concatenate
    into the same file, which suits matrices too large for one task.  The
    text is written as is (no CSV quoting rules of the writer apply).
    """
    if single_file:
        ordered = pack_lines(lines, order, text).repartition(1).sortWithinPartitions("order")
        ordered = ordered.select("size", "packed").mapInArrow(_unpack, StructType([StructField("line", StringType())]))
    else:
        ordered = lines.select(order, text).repartitionByRange(order).sortWithinPartitions(order).select(text)
    ordered.write.mode("overwrite").text(target)


def write_table(df: DataFrame, target: str) -> None:
    """Write ``df`` as a Parquet table, replacing ``target``."""
    df.write.mode("overwrite").parquet(target)
