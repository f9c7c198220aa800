"""Reading a matrix file back, after people have typed baits into its header."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from interactome.functions import PLACEHOLDER_BAIT, is_number
from interactome.sources.sinks import write_table

# Fields before the first run column: prey, a marker, length and a marker.
LEADING_FIELDS = 4
# A tab and the field after it, which may be quoted and then hold tabs and doubled quotes.
_FIELD = r'\t("(?:[^"]++|"")*+"(?=\t|\z)|[^\t]*)'


def _unquoted(field: Column) -> Column:
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) > 1)
    return F.when(quoted, F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))).otherwise(field)


def _fields(line: str) -> Column:
    found = F.regexp_extract_all(F.concat(F.lit("\t"), F.col(line)), F.lit(_FIELD), F.lit(1))
    return F.when(F.contains(line, F.lit('"')), F.transform(found, _unquoted)).otherwise(F.split(line, "\t", -1))


def read_matrix_file(spark: SparkSession, path: str, unlabelled_target: str) -> DataFrame:
    """The cells of a matrix file as (prey, run, bait, bait_sims, length, quantity).

    ``path`` is the file, or a folder of parts that concatenate in name order.  Its first three lines give each
    column's run, bait and similar baits as typed.  Runs whose bait is still the placeholder keep their
    cells and are listed in a table at ``unlabelled_target``.  Before anything is returned every line is
    checked: a ValueError names the first one with another number of fields than line 1, or with a
    length or quantity that is not a number (an empty length is null).  A quoted field can't hold a line break.
    """
    place = F.struct("_metadata.file_path", "_metadata.file_block_start", F.monotonically_increasing_id().alias("row"))
    lines = spark.read.text(path).select(place.alias("place"), "value")
    first = lines.orderBy("place").limit(3).collect()
    header = [r.value.split("\t") for r in first]
    if len(header) < 3 or len(header[0]) < LEADING_FIELDS:
        raise ValueError(f"{path} does not begin with the three header lines of a matrix file")
    width = len(header[0])
    for number, names in enumerate(header, 1):
        if len(names) != width:
            raise ValueError(f"line {number} has {len(names)} fields, line 1 has {width}")

    def at(found) -> Column:
        return F.struct(*map(F.lit, found)).cast("struct<file_path: string, file_block_start: bigint, row: bigint>")

    body = lines.where(F.col("place") > at(first[-1].place)).withColumn("fields", _fields("value"))
    cells = F.slice("fields", LEADING_FIELDS + 1, width)
    length = F.get("fields", F.lit(2))
    sound = (F.size("fields") == width) & F.forall(cells, is_number) & ((length == "") | is_number(length))
    bad = body.where(~F.coalesce(sound, F.lit(False))).agg(F.min(F.struct("place", F.size("fields").alias("n"), F.left("value", F.lit(80)).alias("text")))).first()[0]
    if bad:
        number = lines.where(F.col("place") < at(bad.place)).count() + 1
        fault = f"has {bad.n} fields, line 1 has {width}" if bad.n != width else "has a value that is not a number"
        raise ValueError(f"line {number} {fault}: {bad.text!r}")

    labels = [(i, *names) for i, names in enumerate(zip(*(h[LEADING_FIELDS:] for h in header)))]
    columns = spark.createDataFrame(labels, "column int, run string, bait string, bait_sims string")
    write_table(columns.where(F.col("bait") == PLACEHOLDER_BAIT).select("run"), unlabelled_target)
    values = body.select(
        F.get("fields", F.lit(0)).alias("prey"), length.try_cast("double").alias("length"), F.posexplode(cells).alias("column", "quantity")
    )
    return values.join(columns, "column").select("prey", "run", "bait", "bait_sims", "length", F.col("quantity").cast("double").alias("quantity"))
