"""Helpers shared by the text operators: written steps, samples, components."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farewatch.session import work_path

#: Elements of a long array that are handled together.
BLOCK = 256


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` names it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def in_blocks(values: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of every BLOCK elements of the array ``values``, as an array."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(BLOCK))
    return F.transform(starts, lambda start: use(F.slice(values, start, BLOCK)))


def starts_of(sizes: Column) -> Column:
    """For each of the ``sizes`` (long), the sum of those before it.

    Sums are taken block by block, since appending to an array copies it.
    """

    def sums(values: Column) -> Column:
        first = F.array(F.lit(0).cast("long"))
        return F.aggregate(values, first, lambda seen, size: F.concat(seen, F.array(F.element_at(seen, -1) + size)))

    def joined(blocks: Column) -> Column:
        before = F.slice(sums(F.transform(blocks, lambda block: F.element_at(block, -1))), F.lit(1), F.size(blocks))
        shifted = F.zip_with(blocks, before, lambda block, start: F.transform(F.slice(block, F.lit(1), F.size(block) - 1), lambda x: x + start))
        return F.flatten(shifted)

    return let(sizes, lambda values: let(in_blocks(values, sums), joined))


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the session's shared checkpoint folder and read it back.

    Later steps then read files that every executor can reach, so a lost
    executor costs no recomputation and nothing is computed twice.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bounded_sample(rows: DataFrame, key: str, per_class: int, by: str) -> DataFrame:
    """At most ``per_class`` keys of each value of ``by``, those with the lowest hashes.

    Returns distinct (key, by) rows. The choice depends on the keys alone, so
    repeated runs fit the same model. ``by`` must have few values.
    """
    distinct = rows.select(key, by).dropna().dropDuplicates([key])
    place = F.xxhash64(key)
    low = F.lit(False)
    for value, n in distinct.groupBy(by).count().collect():
        # About four times the keys needed are ranked, however many the class has.
        highest = min((1 << 64) - 1, (1 << 64) * 4 * per_class // n) - (1 << 63)
        low = low | ((F.col(by) == value) & (place <= highest))
    order = Window.partitionBy(by).orderBy(place, F.col(key))
    return distinct.where(low).withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= per_class).drop("_rank")


def components(edges: DataFrame) -> DataFrame:
    """Connected components of the undirected ``edges`` (a, b), both long.

    Returns one row (node, root) for each node that has an edge; all nodes of a
    component share one ``root``. Every round each node hooks onto the
    neighbour (or itself) that comes first in a random order, and the graph is
    contracted to the hooks, which removes a constant share of the nodes. The
    order is a fresh hash per round, so long chains shrink as fast as stars.
    Rounds are written out; all work stays in joins and aggregates.
    """
    levels = []
    edges = written(_both_ways(edges), "links")
    while not edges.isEmpty():
        place = F.xxhash64("b", F.lit(len(levels)))
        own = F.xxhash64("a", F.lit(len(levels)))
        hooks = edges.groupBy(F.col("a").alias("node")).agg(
            F.min(F.struct(place.alias("place"), F.col("b").alias("node"))).alias("first"),
            F.min(own).alias("own"),
        )
        hooks = written(
            hooks.select(
                "node",
                F.when(F.col("first.place") < F.col("own"), F.col("first.node"))
                .otherwise(F.col("node"))
                .alias("hook"),
            ),
            "hooks",
        )
        levels.append(hooks)
        ends = [hooks.select(F.col("node").alias(end), F.col("hook").alias(f"{end}_hook")) for end in "ab"]
        edges = edges.join(ends[0], "a").join(ends[1], "b")
        edges = edges.select(F.col("a_hook").alias("a"), F.col("b_hook").alias("b"))
        edges = written(_both_ways(edges), "links")
    if not levels:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = levels[-1].select("node", F.col("hook").alias("root"))
    for hooks in reversed(levels[:-1]):
        later = roots.select(F.col("node").alias("hook"), "root")
        roots = hooks.join(later, "hook", "left").select("node", F.coalesce("root", "hook").alias("root"))
        roots = written(roots, "roots")
    return roots


def _both_ways(edges: DataFrame) -> DataFrame:
    pair = edges.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    return pair.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("e")).select("e.*")
