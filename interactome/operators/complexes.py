"""Preys and baits that keep turning up together: dense groups of preys, and combinations of baits with common preys.

Preys found by exactly the same baits behave alike, so both jobs first put them together and work on the different bait lists.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from interactome.operators.graph import bait_prey_components
from interactome.sources.tables import materialize

MIN_SHARED, MIN_NEIGHBOURS, MIN_SIZE = 2, 3, 3


def _similar_lists(lists: DataFrame) -> DataFrame:
    """Pairs (a, b) and (b, a) of lists with at least two common baits, which are at least half of all their baits.

    Such lists also share a bait among the rarer half of each, so only those baits are joined: a bait that found almost
    everything is hardly ever among them.
    """
    numbers = lists.select("name", F.explode("baits").alias("bait"))
    rarity = numbers.groupBy("bait").agg(F.count("*").alias("n"))
    ordered = numbers.join(rarity, "bait").groupBy("name").agg(F.sort_array(F.collect_list(F.struct("n", "bait"))).alias("baits"))
    size = F.size("baits")
    rare = ordered.select("name", F.col("baits.bait").alias("baits"), F.explode(F.slice("baits", F.lit(1), size - F.ceil(size / 2).cast("int") + 1)).alias("key"))
    a, b = (rare.select(F.col("name").alias(n), F.col("baits").alias(f"{n}_baits"), "key") for n in "ab")
    near = (F.col("a") < F.col("b")) & (2 * F.size("a_baits") >= F.size("b_baits")) & (2 * F.size("b_baits") >= F.size("a_baits"))
    shared = F.size(F.array_intersect("a_baits", "b_baits"))
    pairs = a.join(b, "key").where(near & (shared >= MIN_SHARED) & (3 * shared >= F.size("a_baits") + F.size("b_baits"))).select("a", "b").distinct()
    return pairs.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("pair")).select("pair.*")


def dense_prey_complexes(sets: DataFrame, min_neighbours: int = MIN_NEIGHBOURS) -> DataFrame:
    """Groups of preys that the same baits found: prey, complex, n_members, n_neighbours.

    Two preys are neighbours if at least two baits found both and these are at least half of the baits that found either.  Preys
    with fewer than ``min_neighbours`` are removed until every remaining one has that many among the remaining; connected ones
    form a complex, named after its least prey.
    """
    found = sets.where("bait IS NOT NULL AND prey IS NOT NULL").groupBy("prey").agg(F.array_sort(F.collect_set("bait")).alias("baits"))
    lists = found.where(F.size("baits") >= MIN_SHARED).groupBy("baits").agg(F.array_sort(F.collect_list("prey")).alias("preys"))
    lists = materialize(lists.select(F.get("preys", F.lit(0)).alias("name"), "baits", "preys", F.size("preys").alias("n")), "bait-lists")
    links = materialize(_similar_lists(lists), "links")
    left, n_left = lists.select("name", "n"), lists.count()
    while True:
        around = links.join(left.withColumnsRenamed({"name": "b", "n": "more"}), "b").groupBy(F.col("a").alias("name")).agg(F.sum("more").alias("more"))
        counted = left.join(around, "name", "left").select("name", "n", (F.col("n") - 1 + F.coalesce("more", F.lit(0))).alias("n_neighbours"))
        counted = materialize(counted.where(F.col("n_neighbours") >= min_neighbours), "core")
        left, before, n_left = counted.select("name", "n"), n_left, counted.count()
        if n_left == before:
            break
    # Components of lists and links: a link is a node of its own that two lists share.
    links = links.join(left.select(F.col("name").alias("a")), "a").join(left.select(F.col("name").alias("b")), "b")
    link = F.to_json(F.struct(F.least("a", "b"), F.greatest("a", "b")))
    graph = links.select(F.col("a").alias("bait"), link.alias("prey")).unionByName(left.select(F.col("name").alias("bait"), F.col("name").alias("prey")))
    of = bait_prey_components(graph).where("kind = 'bait'").select(F.col("node").alias("name"), F.col("component").alias("complex"))
    members = counted.join(of, "name")
    sizes = members.groupBy("complex").agg(F.sum("n").alias("n_members"))
    rows = members.join(sizes, "complex").join(lists.select("name", "preys"), "name")
    return rows.select(F.explode("preys").alias("prey"), "complex", "n_members", F.col("n_neighbours").cast("long").alias("n_neighbours"))


def closed_combinations(lists: list[tuple[int, int]], first: int, min_size: int) -> Iterator[tuple[int, int]]:
    """All closed combinations whose lowest bait is ``first``, with their sizes.

    ``lists`` are the (baits, preys) of all lists with that bait, baits as the bits of a number.  A combination grows by one bait
    at a time, to all baits that its lists have in common; it is kept only if that adds no bait below the new one, so each is
    reached in one way.
    """

    def common(chosen: list[tuple[int, int]]) -> int:
        baits = -1
        for mask, _ in chosen:
            baits &= mask
        return baits

    waiting = [(common(lists), first, lists)]
    if waiting[0][0] & ((1 << first) - 1) or sum(n for _, n in lists) < min_size:
        return
    while waiting:
        baits, last, chosen = waiting.pop()
        yield baits, sum(n for _, n in chosen)
        open_baits = 0
        for mask, _ in chosen:
            open_baits |= mask
        open_baits = (open_baits & ~baits) >> (last + 1) << (last + 1)
        while open_baits:
            low = open_baits & -open_baits
            open_baits ^= low
            having = [x for x in chosen if x[0] & low]
            if sum(n for _, n in having) >= min_size:
                grown = common(having)
                if not (grown ^ baits) & (low - 1):
                    waiting.append((grown, low.bit_length() - 1, having))


def shared_prey_combinations(sets: DataFrame, min_size: int = MIN_SIZE) -> DataFrame:
    """Every group of baits with at least ``min_size`` common preys, whoever else found them: sets, degree, size.

    Only combinations to which no bait can be added without losing a prey are listed, so no row repeats another's preys.  There is
    no limit on baits or rows.  The combinations with a given lowest bait are found in one task, from the different
    bait lists of its preys.
    """
    lists = sets.where("bait IS NOT NULL").groupBy("prey").agg(F.array_sort(F.collect_set("bait")).alias("baits")).groupBy("baits").agg(F.count("*").alias("n"))

    def mine(table: pa.Table) -> pa.Table:
        members = table["baits"].to_pylist()
        first = table["first"][0].as_py()
        # Binary order of the names is the order of their bytes.
        names = sorted({b for baits in members for b in baits}, key=str.encode)
        place = {name: i for i, name in enumerate(names)}
        masks = [(sum(1 << place[b] for b in baits), n) for baits, n in zip(members, table["n"].to_pylist())]
        rows = []
        for baits, size in closed_combinations(masks, place[first], min_size):
            chosen = [name for i, name in enumerate(names) if baits >> i & 1]
            if len(chosen) > 1:
                rows.append(("&".join(chosen), len(chosen), size))
        return pa.table([pa.array(c, t) for c, t in zip(zip(*rows) if rows else ([], [], []), (pa.string(), pa.int32(), pa.int64()))], ["sets", "degree", "size"])

    return lists.select("baits", "n", F.explode("baits").alias("first")).groupBy("first").applyInArrow(mine, "sets string, degree int, size long")
