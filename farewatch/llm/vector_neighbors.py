"""Near-duplicate vectors by range search on a robust-pruned flat graph.

Distinct vectors are dealt to overlapping shards around cluster centres. In
each shard every vector gets a short adjacency list: near neighbours, less those
that a kept neighbour covers. The lists of all shards are united, and each
vector then searches its shards greedily from the medoid and its own place; as
soon as it meets vectors in range it follows all of their links too. Vectors
that links connect are then dealt to shards together and searched once more,
which finds the links between members of a group that met in no shard before.
Two vectors without other links meet only in a cluster that both are dealt to, so
the more clusters there are, the more of them each vector joins. Links are
verified in double precision, and recall is audited against brute force.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farewatch.llm.shared import components, written

#: Vectors a shard should hold, and clusters at most (their centres go to all tasks).
SHARD_ROWS = 1_000
MOST_CLUSTERS = 8_192
#: Candidates and kept links of a vector's adjacency list, and the search's beam.
CANDIDATES, DEGREE, BEAM = 64, 24, 12
#: A covered neighbour is one that a kept neighbour is this many times nearer to.
PRUNE = 1.2
#: Queries searched side by side.
BLOCK = 256
#: Vectors compared with brute force at first and at most, and how many of them should have links.
AUDITED, MOST_AUDITED, AUDITED_LINKED = 400, 6_400, 100
#: Pairs made up to see how many clusters a vector must join.
TRIAL_PAIRS = 1_000


def unit_vectors(column: pd.Series) -> np.ndarray:
    return np.array(column.tolist(), np.float64)


def cluster_centres(sample: np.ndarray, clusters: int, seed: int = 3) -> np.ndarray:
    """Spherical k-means on a sample of unit vectors."""
    rng = np.random.default_rng(seed)
    centres = sample[rng.choice(len(sample), min(clusters, len(sample)), replace=False)]
    for _ in range(6):
        nearest = np.concatenate([(part @ centres.T).argmax(axis=1) for part in np.array_split(sample, len(sample) // 2_000 + 1)])
        sums = np.stack([np.bincount(nearest, sample[:, k], len(centres)) for k in range(sample.shape[1])], axis=1)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(size > 1e-9, sums / np.maximum(size, 1e-9), centres)
    return centres


def pruned_lists(vectors: np.ndarray) -> np.ndarray:
    """Adjacency lists (rows of DEGREE places, -1 where unused) after robust pruning."""
    n = len(vectors)
    wide = min(CANDIDATES, n - 1)
    lists = np.full((n, DEGREE), -1)
    if wide < 1:
        return lists
    for begin in range(0, n, BLOCK):
        block = np.arange(begin, min(n, begin + BLOCK))
        near = vectors[block] @ vectors.T
        near[np.arange(len(block)), block] = -np.inf
        candidates = np.argpartition(-near, wide - 1, axis=1)[:, :wide]
        order = np.argsort(-np.take_along_axis(near, candidates, axis=1), axis=1, kind="stable")
        candidates = np.take_along_axis(candidates, order, axis=1)
        distance = 1 - np.take_along_axis(near, candidates, axis=1)
        around = vectors[candidates]
        between = 1 - around @ around.transpose(0, 2, 1)
        left = np.ones(candidates.shape, bool)
        for place in range(DEGREE):
            rows = np.flatnonzero(left.any(axis=1))
            if not len(rows):
                break
            kept = left[rows].argmax(axis=1)  # the nearest candidate that is left
            lists[block[rows], place] = candidates[rows, kept]
            left[rows] &= PRUNE * between[rows, kept] > distance[rows]
            left[rows, kept] = False
    return lists


def both_ways(lists: np.ndarray) -> list[np.ndarray]:
    """Each vector's list with the vectors that keep it, so that none is out of reach."""
    a, place = np.nonzero(lists >= 0)
    b = lists[a, place]
    pairs = np.unique(np.concatenate([a * len(lists) + b, b * len(lists) + a]))
    return np.split(pairs % max(1, len(lists)), np.searchsorted(pairs, np.arange(1, len(lists)) * len(lists)))


def range_search(vectors: np.ndarray, lists: list[np.ndarray], least: float) -> tuple[np.ndarray, np.ndarray]:
    """All (query, found) places with cosine >= ``least`` that the search reaches."""
    sizes = np.array([len(near) for near in lists])
    starts, links = np.cumsum(sizes) - sizes, np.concatenate(lists).astype(np.int64)
    medoid = int((vectors @ vectors.mean(axis=0)).argmax())
    queries, found = [], []
    for begin in range(0, len(vectors), BLOCK):
        own = np.arange(begin, min(len(vectors), begin + BLOCK))
        near = np.full((len(own), len(vectors)), -np.inf)
        near[:, medoid] = vectors[own] @ vectors[medoid]
        near[np.arange(len(own)), own] = 1.0
        fresh = near > -np.inf
        active, rank = np.arange(len(own)), min(BEAM, len(vectors))
        while len(active):
            # Every unexpanded vector in range or within the beam.
            edge = -np.partition(-near[active], rank - 1, axis=1)[:, rank - 1 : rank]
            q, node = np.nonzero(fresh[active] & (near[active] >= np.minimum(edge, least)))
            q = active[q]
            active = np.unique(q)
            fresh[q, node] = False
            count = sizes[node]
            to = links[np.repeat(starts[node] - np.cumsum(count) + count, count) + np.arange(count.sum())]
            q = np.repeat(q, count)
            new = near[q, to] == -np.inf
            pairs = np.unique(q[new] * len(vectors) + to[new])
            q, to = pairs // len(vectors), pairs % len(vectors)
            for part in range(0, len(q), 100_000):
                a, b = q[part : part + 100_000], to[part : part + 100_000]
                near[a, b] = np.einsum("nd,nd->n", vectors[own[a]], vectors[b])
            fresh[q, to] = True
        q, to = np.nonzero(near >= least)
        queries.append(own[q])
        found.append(to)
    return np.concatenate(queries), np.concatenate(found)


def clusters_to_join(sample: np.ndarray, centres: np.ndarray, least: float, share: float, seed: int = 5) -> int:
    """Nearest clusters each vector must join for ``share`` of the pairs at cosine ``least`` to meet.

    The pairs are sampled vectors and partners turned away from them in random
    directions, spread as the sample is.
    """
    rng = np.random.default_rng(seed)
    sample = sample[rng.permutation(len(sample))[:TRIAL_PAIRS]]
    away = rng.normal(size=(len(sample), len(sample))) @ sample
    away -= np.einsum("nd,nd->n", away, sample)[:, None] * sample
    away /= np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-9)
    partners = least * sample + np.sqrt(max(0.0, 1 - least**2)) * away
    needed = []
    for part in np.array_split(np.arange(len(sample)), len(sample) // BLOCK + 1):
        ranks = [np.argsort(np.argsort(-ends[part] @ centres.T, axis=1), axis=1) for ends in (sample, partners)]
        needed.append(np.maximum(*ranks).min(axis=1) + 1)
    return int(np.quantile(np.concatenate(needed), share, method="inverted_cdf"))


def _nearest_clusters(nodes: DataFrame, centres: np.ndarray, overlap: int) -> DataFrame:
    """Adds ``clusters``: the ``overlap`` clusters whose centres are nearest."""
    wide = min(overlap, len(centres))

    def nearest(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            near = unit_vectors(batch) @ centres.T if len(batch) else np.empty((0, len(centres)))
            yield pd.Series(list(np.argpartition(-near, wide - 1, axis=1)[:, :wide]), dtype=object)

    return nodes.withColumn("clusters", F.pandas_udf(nearest, "array<long>")("unit"))


def _deal(clustered: DataFrame) -> DataFrame:
    """Replaces ``clusters`` by ``shards``: the ids of all shards that hold the vector.

    A cluster that outgrows a shard is cut into blocks, and every pair of its
    blocks is a shard, so that no task holds more and no pair is missed.
    """
    dealt = written(clustered, "dealt-vectors")
    each = dealt.select("node", F.explode("clusters").alias("cluster"))
    sizes = each.groupBy("cluster").agg(F.ceil(F.count("*") / (3 * SHARD_ROWS)).alias("blocks"))
    placed = each.join(sizes, "cluster").withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    pairs = F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1),
        lambda other: (F.col("cluster") * (1 << 20) + F.least("block", other)) * (1 << 20) + F.greatest("block", other),
    )
    shards = placed.groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list(pairs))).alias("shards"))
    return dealt.drop("clusters").join(shards, "node")


def _build(shard: pd.DataFrame) -> pd.DataFrame:
    lists, nodes = both_ways(pruned_lists(unit_vectors(shard["unit"]))), shard["node"].to_numpy()
    return pd.DataFrame({"node": nodes, "near": [nodes[near] for near in lists]})


def _search(least: float):
    def search(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values("node", ignore_index=True)
        nodes, copies = shard["node"].to_numpy(), shard["copies"].to_numpy()
        lists = []
        for near in shard["near"]:
            # United lists also name vectors of other shards.
            place = np.minimum(np.searchsorted(nodes, near), len(nodes) - 1)
            lists.append(place[nodes[place] == near])
        a, b = range_search(unit_vectors(shard["unit"]), lists, least)
        # Either end may have found a link; it counts for both, once.
        pairs = np.unique(np.concatenate([a * len(nodes) + b, b * len(nodes) + a]))
        a, b = pairs // len(nodes), pairs % len(nodes)
        a, b = a[a != b], b[a != b]
        root = np.arange(len(nodes))
        while True:
            lower = root.copy()
            np.minimum.at(lower, a, root[b])
            if (lower == root).all():
                break
            root = lower
        # A link in several shards counts in the first of them.
        own = int(shard["shard"].iloc[0])
        earlier = [{s for s in shards if s < own} for shards in shard["shards"]]
        if any(earlier):
            first = np.fromiter((not earlier[i] or earlier[i].isdisjoint(earlier[j]) for i, j in zip(a.tolist(), b.tolist())), bool, len(a))
            a, b = a[first], b[first]
        links = np.bincount(a, copies[b], len(nodes)).astype(np.int64)
        return pd.DataFrame({"node": nodes, "links": links, "root": nodes[root]})

    return search


def _find_links(clustered: DataFrame, least: float) -> DataFrame:
    """Build, unite and search the shards' graphs: (node, links, root) per shard and vector."""
    members = written(_deal(clustered), "shard-members")
    sharded = members.select("*", F.explode("shards").alias("shard"))
    lists = sharded.select("node", "unit", "shard").groupBy("shard").applyInPandas(_build, "node long, near array<long>")
    united = lists.groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"))
    searched = sharded.join(written(united, "adjacency"), "node").select("node", "unit", "copies", "shard", "shards", "near")
    found = searched.groupBy("shard").applyInPandas(_search(least), "node long, links long, root long")
    return written(found, "vector-links")


def _true_links(nodes: DataFrame, least: float) -> DataFrame:
    """Links to other nodes, found by brute force, of audited vectors that have any: (node, true).

    Blocks of vectors are added until AUDITED_LINKED of them have links.
    """
    chosen = nodes.orderBy(F.xxhash64("node", F.lit(1))).limit(MOST_AUDITED).select("node", "unit", "copies").toPandas()
    linked: list[tuple[int, int]] = []
    begin, end = 0, AUDITED
    while begin < len(chosen) and len(linked) < AUDITED_LINKED:
        block = chosen.iloc[begin:end]
        ids, queries = block["node"].to_numpy(), unit_vectors(block["unit"])

        def count(batches: Iterator[pd.DataFrame], ids=ids, queries=queries) -> Iterator[pd.DataFrame]:
            total = np.zeros(len(ids), np.int64)
            for batch in batches:
                if len(batch):
                    units, copies = unit_vectors(batch["unit"]), batch["copies"].to_numpy()
                    for part in range(0, len(ids), BLOCK):
                        total[part : part + BLOCK] += (queries[part : part + BLOCK] @ units.T >= least) @ copies
            yield pd.DataFrame({"node": ids, "true": total})

        counted = nodes.select("unit", "copies").mapInPandas(count, "node long, true long").groupBy("node").agg(F.sum("true").alias("true"))
        # Brute force also counts the vector itself and its copies.
        own = dict(zip(ids.tolist(), block["copies"].tolist()))
        linked += [(r.node, r.true - own[r.node]) for r in counted.collect() if r.true > own[r.node]]
        begin, end = end, 4 * end
    return nodes.sparkSession.createDataFrame(linked, "node long, true long")


def _recall(true: DataFrame, links: DataFrame) -> float | None:
    """Mean share of an audited vector's ``true`` links that are in ``links``; None if there are none.

    Each vector counts the same, so a large group does not hide missing pairs.
    """
    return true.join(links, "node", "left").agg(F.avg(F.coalesce("links", F.lit(0)) / F.col("true"))).first()[0]


def near_vectors(
    vectors: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    min_cosine: float = 0.9,
    min_recall: float = 0.95,
    overlap: int = 3,
) -> DataFrame:
    """One row per row of ``vectors``: key, ``n_links``, ``component_id``, ``recall``.

    ``n_links`` counts the other rows whose cosine is at least ``min_cosine``,
    ``component_id`` is the smallest key that links reach, and ``recall`` the
    share of its links that an audited vector has on average, null if no audited
    vector has any. Each vector joins at least ``overlap`` clusters, and more
    until ``min_recall`` is met.
    Equal vectors are one node of the graph. Vectors that are null, zero, or hold
    null or non-finite components link with nothing. Vectors of each number of
    components are searched on their own and meet ``min_recall`` each; every row has
    the ``recall`` of all together. Other columns are not read.
    """
    values = F.transform(F.col(vector), lambda x: x.cast("double"))
    norm = F.sqrt(F.aggregate(values, F.lit(0.0), lambda total, x: total + x * x))
    rows = vectors.select(F.col(key).alias("key"), values.alias("values"), norm.alias("norm"))
    usable = F.col("norm").isNotNull() & (F.col("norm") > 0) & (F.col("norm") < float("inf"))
    usable = F.coalesce(usable, F.lit(False))
    unit = F.transform("values", lambda x: x / F.col("norm"))
    rows = written(rows.select("key", F.when(usable, unit).alias("unit")), "unit-vectors")
    found = rows.where("unit is null").select("key", F.lit(0).cast("long").alias("n_links"), F.col("key").alias("component_id"))
    audited, share = 0, 0.0
    for size in rows.where("unit is not null").select(F.size("unit")).distinct().collect():
        linked, true, recall = _linked(rows.where(F.size("unit") == size[0]), min_cosine, min_recall, overlap)
        found = found.unionByName(linked)
        audited, share = audited + true, share + true * (recall or 0.0)
    return found.withColumn("recall", F.lit(share / audited if audited else None).cast("double")).withColumnRenamed("key", key)


def _linked(rows: DataFrame, min_cosine: float, min_recall: float, overlap: int) -> tuple[DataFrame, int, float | None]:
    """Links and groups of unit vectors (key, unit) of one length, how many audited vectors have links, and the recall."""
    nodes = rows.groupBy("unit").agg(F.count("*").alias("copies"), F.min("key").alias("first"))
    nodes = written(nodes.withColumn("node", F.monotonically_increasing_id()), "distinct-vectors")
    distinct = nodes.count()
    clusters = min(MOST_CLUSTERS, -(-distinct // SHARD_ROWS))
    sample = unit_vectors(nodes.orderBy(F.xxhash64("node")).limit(20 * clusters).select("unit").toPandas()["unit"])
    centres = cluster_centres(sample, clusters)
    # Half of the links that may be missing are left to the search within shards.
    overlap = max(overlap, clusters_to_join(sample, centres, min_cosine, (1 + min_recall) / 2))
    true = _true_links(nodes, min_cosine)
    while True:
        first = _find_links(_nearest_clusters(nodes, centres, overlap), min_cosine)
        groups = written(components(first.select(F.col("node").alias("a"), F.col("root").alias("b"))), "vector-groups")
        together = F.array(F.pmod(F.xxhash64("root"), F.lit(-(-groups.count() // SHARD_ROWS) or 1)))
        found = _find_links(nodes.join(groups, "node").withColumn("clusters", together).drop("root"), min_cosine)
        links = found.groupBy("node").agg(F.sum("links").alias("links"))
        recall = _recall(true, links)
        if recall is None or recall >= min_recall or overlap >= clusters:
            break
        overlap *= 2
    edges = first.unionByName(found)
    roots = components(edges.select(F.col("node").alias("a"), F.col("root").alias("b")))
    labelled = nodes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = labelled.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = labelled.join(smallest, "root").join(links, "node", "left")
    groups = groups.select("unit", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    return rows.join(groups, "unit").select("key", "n_links", "component_id"), true.count(), recall
