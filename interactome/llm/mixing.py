"""Mixing text sources to target weights by capped water-filling.

Every source should get its share of the mix, but no document is repeated more than a
fixed number of times.  Sources whose share would exceed that stop there, and what they
leave is shared by weight among the others, until none is above its cap.  Everything is DataFrame and
SQL expressions; only totals per source and size class are gathered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from interactome.sources.tables import materialize

#: Documents of one source and size class are drawn in this many parts.
PARTS = 1024
DEFAULT_WEIGHTS = (1.0, 2.0, 3.0)


def word_count(text: Column | str) -> Column:
    """Number of runs of characters other than white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")


def targets(totals: DataFrame, weights: Sequence[float] = DEFAULT_WEIGHTS, max_epochs: int = 3) -> DataFrame:
    """Add ``target`` to one row per source with (source, source_size).

    Sources in order of their names, null last, take the weights in turn.  A target is the least
    of ``max_epochs`` times the source's size and one common level times its weight; the level is
    set so that the targets add up to all sizes.  This is where clamping and resharing in turns ends.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    place = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    ranked = totals.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (place + 1).cast("int")))
    ranked = ranked.withColumn("cap", F.col("source_size") * float(max_epochs)).withColumn("fills_at", F.col("cap") / F.col("weight"))
    filling = Window.orderBy("fills_at", F.asc_nulls_last("source"))
    before, after, all_rows = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing), Window.partitionBy()
    left = F.sum("source_size").over(all_rows) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    ranked = ranked.withColumn("level", left / F.sum("weight").over(after))
    level = F.max(F.when(F.col("level") < F.col("fills_at"), F.col("level"))).over(all_rows)
    return ranked.select(
        "source", "source_size", F.coalesce(F.least("cap", level * F.col("weight")), "cap").alias("target")
    )


def _size_class() -> Column:
    return F.when(F.col("size") > 0, F.floor(F.log2("size"))).otherwise(-1).cast("int")


def _part(seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(PARTS)).cast("int")


def mixing_plan(sized: DataFrame, weights: Sequence[float] = DEFAULT_WEIGHTS, max_epochs: int = 3, seed: int = 0) -> DataFrame:
    """One row per source: its target, how often all its documents are taken, and which once more.

    ``sized`` has (id, source, size).  A target of 2.4 times the source takes every document twice
    and 0.4 of the words once more.  Those are drawn by a seeded hash, class by class
    from the largest documents to the smallest; each class makes up for what the larger ones
    took too much or too little, so the smallest documents settle the total.
    """
    cells = sized.groupBy("source", _size_class().alias("class"), _part(seed).alias("part")).agg(F.sum("size").alias("words"))
    cells = materialize(cells, "mixture")
    upto = Window.partitionBy("source", "class").orderBy("part")
    steps = cells.withColumn("upto", F.sum("words").over(upto))
    classes = steps.groupBy("source", "class").agg(
        F.sum("words").alias("words"),
        F.collect_list(F.struct((F.col("part") + 1).alias("cut"), "upto")).alias("cuts"),
    )
    classes = classes.groupBy("source").agg(
        F.sort_array(F.collect_list(F.struct("class", "words", "cuts")), asc=False).alias("classes")
    )
    wanted = targets(cells.groupBy("source").agg(F.sum("words").alias("source_size")), weights, max_epochs)
    wanted = wanted.withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
    wanted = wanted.withColumn(
        "share", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size") - F.col("epochs")).otherwise(0.0)
    )

    def draw(state: Column, found: Column) -> Column:
        due = F.col("share") * found["words"] + state["due"]
        ends = F.transform(found["cuts"], lambda c: F.struct(F.abs(c["upto"] - due).alias("off"), c["upto"].alias("upto"), c["cut"].alias("cut")))
        none = F.struct(F.abs(due).alias("off"), F.lit(0).cast("long").alias("upto"), F.lit(0).alias("cut"))
        nearest = F.least(F.array_min(ends), none)
        return F.transform(
            F.array(nearest),
            lambda n: F.struct((due - n["upto"]).alias("due"), F.map_concat(state["cuts"], F.create_map(found["class"], n["cut"])).alias("cuts")),
        )[0]

    start = F.struct(F.lit(0.0).alias("due"), F.expr("cast(map() as map<int, int>)").alias("cuts"))
    joined = wanted.join(classes.withColumnRenamed("source", "named"), F.col("source").eqNullSafe(F.col("named")))
    plan = joined.select(
        "source", "source_size", "target", F.col("epochs").cast("long").alias("epochs"), F.aggregate("classes", start, draw)["cuts"].alias("cuts")
    )
    return materialize(plan, "plan")


def repetitions(sized: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """Add source_size, target and ``repeats``, how often the mix holds the document."""
    plan = plan.withColumnRenamed("source", "planned")
    more = F.when(_part(seed) < F.element_at("cuts", _size_class()), 1).otherwise(0)
    joined = sized.join(plan, F.col("source").eqNullSafe(F.col("planned")))
    return joined.withColumn("repeats", F.col("epochs") + more).drop("planned", "epochs", "cuts")


def mix_documents(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    weights: Sequence[float] = DEFAULT_WEIGHTS,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """The mixed documents: each row as often as the mix holds it, with all its columns.

    Null texts have size 0; a source without any word gets no document.  Rows with equal ids
    are drawn together.  A null source is a source of its own.  An empty table gives an empty mix.
    """
    sized = documents.select(
        F.struct("*").alias("row"), F.col(id_column).alias("id"), F.col(source_column).alias("source"), word_count(text_column).alias("size")
    )
    plan = mixing_plan(sized.select("id", "source", "size"), weights, max_epochs, seed)
    taken = repetitions(sized, plan, seed).where("repeats > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("repeats").cast("int")))).select("row.*")
