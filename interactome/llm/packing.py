"""Pack tokenised documents into training sequences of one length.

Shortest-pack-first on the histogram of lengths: every document is cut into full sequences and a rest, lengths
are placed from the longest down, each into the emptiest packs that still have room, and only counts of packs
are kept.  Pieces of one length are alike for this, so the plan has a bounded size however many documents there
are; a piece finds its place by its rank among the pieces of its length.
"""

from __future__ import annotations

import base64
import heapq
import os
import zlib
from collections.abc import Iterator, Mapping, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from interactome.llm.words import slices
from interactome.sources.tables import materialize

SEQUENCE_TOKENS = 1024
END_OF_TEXT = 0
VOCABULARY = "byte_bpe_50k.tiktoken"
# How the vocabulary's texts are cut before merging: contractions, then letters, digits, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECES = "start long, length int, ids_crc32 long, doc_tokens long, part int, place long"


@lru_cache(maxsize=2)
def _encoding(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("vocabulary", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def token_pieces(documents: DataFrame, keep: Sequence[str], size: int = SEQUENCE_TOKENS, vocabulary: str | None = None) -> DataFrame:
    """The documents' ids cut into pieces of ``size`` and a shorter rest: struct ``row`` (the ``keep`` columns) and struct ``piece``.

    A document is the ids of its text and an end id, so a null or empty text is one piece of one id.  ``piece``
    has the number of ids before it, its length, a checksum of its ids, the document's number of ids, the task
    that made it and its place among that task's pieces of the same length.  ``vocabulary`` is a file of ranked
    byte pairs; by default the one of the tokenizer folder that the environment names.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row")
    packed = documents.select(row, F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
        part = TaskContext.get().partitionId()
        seen = [0] * (size + 1)
        for batch in slices(batches, "text"):
            source, pieces = [], []
            for i, text in enumerate(batch["text"]):
                ids = np.array(encoding.encode_ordinary(text.as_py()) + [END_OF_TEXT], "<u4")
                for start in range(0, len(ids), size):
                    piece = ids[start : start + size]
                    source.append(i)
                    pieces.append((start, len(piece), zlib.crc32(piece), len(ids), part, seen[len(piece)]))
                    seen[len(piece)] += 1
            columns = [pa.array(values, field.type) for values, field in zip(zip(*pieces), arrow_piece)]
            yield pa.RecordBatch.from_arrays([batch["row"].take(pa.array(source)), pa.StructArray.from_arrays(columns, fields=list(arrow_piece))], ["row", "piece"])

    piece_type = T._parse_datatype_string(PIECES)
    arrow_piece = pa.schema([(f.name, pa.int32() if f.dataType == T.IntegerType() else pa.int64()) for f in piece_type])
    return packed.mapInArrow(cut, T.StructType([T.StructField("row", packed.schema["row"].dataType), T.StructField("piece", piece_type)]))


def packing_plan(histogram: Mapping[int, int], size: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int]]:
    """Where the pieces of each length go: (length, first rank, end rank, first sequence, offset).

    Ranks count from 0 within a length; rank ``first + i`` lies in sequence ``first sequence + i``.  Packs that are filled
    alike are handled as one range, so the plan grows with the number of lengths and not with that of pieces.
    """
    plan = []
    packs: list[tuple[int, int, int]] = []  # (tokens in each, first sequence, sequences), emptiest first
    opened = 0
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        filled = []
        while left and packs and packs[0][0] + length <= size:
            used, first, n = heapq.heappop(packs)
            taken = min(n, left)
            plan.append((length, rank, rank + taken, first, used))
            heapq.heappush(packs, (used + length, first, taken))
            if taken < n:
                heapq.heappush(packs, (used, first + taken, n - taken))
            rank, left = rank + taken, left - taken
        each = size // length
        for n, copies in ((left // each, each), (1, left % each)):
            if n and copies:
                for i in range(copies):
                    plan.append((length, rank, rank + n, opened, i * length))
                    rank += n
                filled.append((copies * length, opened, n))
                opened += n
        for pack in filled:
            heapq.heappush(packs, pack)
    return plan


def pack_documents(documents: DataFrame, keep: Sequence[str] = ("doc_id",), size: int = SEQUENCE_TOKENS, vocabulary: str | None = None) -> DataFrame:
    """Every piece of every document with its sequence and its offset there.

    Sequences hold at most ``size`` ids and are filled from offset 0 without gaps; each id of a document lies in exactly
    one piece.  Repeated rows are packed once each, and an empty table gives no rows.  The result has struct ``row`` with the
    ``keep`` columns, struct ``piece`` (see :func:`token_pieces`), ``sequence_id`` and ``offset``.

    Texts are tokenised once.  Only the histogram, a row per length, comes to the driver; a length that many documents
    share is numbered by task, so no task has to sort it.
    """
    spark = documents.sparkSession
    pieces = materialize(token_pieces(documents, keep, size, vocabulary), "pieces")
    parts = materialize(pieces.groupBy("piece.length", "piece.part").agg(F.count("*").alias("n")), "lengths")
    histogram = {r["length"]: r["n"] for r in parts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = spark.createDataFrame(packing_plan(histogram, size), "length int, first long, end long, sequence long, offset long")
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.select("row", "piece", "piece.length", "piece.part").join(before, ["length", "part"])
    ranked = ranked.select("row", "piece", "length", (F.col("before") + F.col("piece.place")).alias("rank"))
    placed = ranked.join(F.broadcast(plan), "length").where("rank >= first AND rank < end")
    return placed.select("row", "piece", (F.col("sequence") + F.col("rank") - F.col("first")).alias("sequence_id"), "offset")
