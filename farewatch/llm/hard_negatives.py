"""Hard negatives for anchors: near rows of another label, by exact inner product.

Anchors are clustered, and each cluster shares one list: the candidates in falling
order of an upper bound for their product with any member. A member at angle a from
the centre, and a candidate at angle c, are at least c - a apart, so no product
exceeds both lengths times cos(c - the widest a). Every member walks its cluster's
list and stops once the bound certifies that nothing further on can change its
result, so results are exact.

Anchors come in blocks of bounded size; each block meets all candidates where they
lie, once for positives and once for negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farewatch.llm.shared import written
from farewatch.llm.vector_neighbors import cluster_centres
from farewatch.session import work_path

#: Anchors that meet the candidates at once, and members of a cluster on average.
ANCHORS, MEMBERS = 16_384, 64
#: Candidates that a task sorts at once, and those a member walks between two checks.
CANDIDATES, STEP = 65_536, 1_024
#: Products of vectors up to this length are exact.
LONGEST = float(1 << 26)
#: Below and above all products.
NONE, LEAST, MOST = -(1 << 52) - 1, -(1 << 52), 1 << 52


@dataclass
class Cluster:
    """Anchors of one label, with the ranges of products that each of them looks for."""

    label: int
    places: np.ndarray  # in the block of anchors
    keys: np.ndarray
    vectors: np.ndarray
    low: np.ndarray  # a row for each member, a column for each range
    high: np.ndarray

    def __post_init__(self):
        self.lengths = np.linalg.norm(self.vectors, axis=1)
        units = self.vectors / np.maximum(self.lengths, 1e-9)[:, None]
        centre = units.sum(axis=0)
        self.centre = centre / max(float(np.linalg.norm(centre)), 1e-9)
        self.width = float(np.arccos(np.clip(units @ self.centre, -1, 1)).max())


def make_clusters(anchors: pd.DataFrame, low: np.ndarray, high: np.ndarray) -> list[Cluster]:
    """Cluster the anchors of each label by direction."""
    vectors, labels, keys = np.stack(anchors["vector"]).astype(np.float64), anchors["label"].to_numpy(), anchors["key"].to_numpy()
    units = vectors / np.maximum(np.linalg.norm(vectors, axis=1), 1e-9)[:, None]
    clusters = []
    for label in np.unique(labels):
        own = np.flatnonzero(labels == label)
        centres = cluster_centres(units[own], -(-len(own) // MEMBERS))
        nearest = (units[own] @ centres.T).argmax(axis=1)
        for members in (own[nearest == c] for c in np.unique(nearest)):
            clusters.append(Cluster(int(label), members, keys[members], vectors[members], low[members], high[members]))
    return clusters


class Best:
    """The first ``k`` candidates for each range of each member of a cluster."""

    def __init__(self, cluster: Cluster, k: int):
        self.cluster = cluster
        self.scores = np.full((*cluster.low.shape, k), NONE)
        self.keys = np.full((*cluster.low.shape, k), np.iinfo(np.int64).max)

    def unsettled(self, members: np.ndarray, bound: float) -> np.ndarray:
        """The members for whom a candidate with this bound could still count."""
        most = np.floor(self.cluster.lengths[members] * bound * (1 + 1e-9) + 1e-3)[:, None]
        low, high = self.cluster.low[members], self.cluster.high[members]
        missing = (low <= high) & (most >= low) & (most >= self.scores[members, :, -1])
        return members[missing.any(axis=1)]

    def take(self, members: np.ndarray, scores: np.ndarray, keys: np.ndarray) -> None:
        """Let the candidates ``keys``, in rising order, compete for the members' places."""
        k = self.scores.shape[2]
        places = len(keys) - 1 - np.arange(len(keys))
        for r in range(self.scores.shape[1]):
            fits = (scores >= self.cluster.low[members, r, None]) & (scores <= self.cluster.high[members, r, None])
            fits &= scores >= self.scores[members, r, -1, None]
            rows = np.flatnonzero(fits.any(axis=1))
            if not len(rows):
                continue
            # One number holds the score and, for equal scores, the order of the keys.
            ranked = np.where(fits[rows], scores[rows], NONE) * len(keys) + places
            first = np.argpartition(-ranked, min(k, len(keys)) - 1, axis=1)[:, :k]
            fit = np.take_along_axis(fits[rows], first, axis=1)
            new = np.where(fit, np.take_along_axis(scores[rows], first, axis=1), NONE)
            both = np.concatenate([self.scores[members[rows], r], new], axis=1)
            names = np.concatenate([self.keys[members[rows], r], np.where(fit, keys[first], np.iinfo(np.int64).max)], axis=1)
            order = np.lexsort((names, -both))[:, :k]
            self.scores[members[rows], r] = np.take_along_axis(both, order, axis=1)
            self.keys[members[rows], r] = np.take_along_axis(names, order, axis=1)


def walk(best: Best, keys: np.ndarray, vectors: np.ndarray) -> None:
    """Sort the candidates for the cluster once; every member walks them until it is settled."""
    cluster = best.cluster
    lengths = np.linalg.norm(vectors, axis=1)
    angles = np.arccos(np.clip(vectors @ cluster.centre / np.maximum(lengths, 1e-9), -1, 1))
    bounds = lengths * np.cos(np.maximum(angles - cluster.width, 0))
    order = np.argsort(-bounds)
    members = np.arange(len(cluster.keys))
    for begin in range(0, len(order), STEP):
        members = best.unsettled(members, float(bounds[order[begin]]))
        if not len(members):
            break
        part = order[begin : begin + STEP]
        part = part[np.argsort(keys[part], kind="stable")]
        scores = (cluster.vectors[members] @ vectors[part].T).astype(np.int64)
        own = cluster.keys[members, None] == keys[part]
        scores[own] = NONE
        best.take(members, scores, keys[part])


def _search(candidates: DataFrame, clusters: list[Cluster], k: int, same_label: bool) -> DataFrame:
    """The first ``k`` candidates for each range of each anchor: (anchor, range, key, score, rank).

    An anchor is named by its place in the block.
    """

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = [Best(cluster, k) for cluster in clusters]
        for block in _blocks(batches):
            keys, labels = block["key"].to_numpy(), block["label"].to_numpy()
            vectors = np.stack(block["vector"]).astype(np.float64)
            for label in {cluster.label for cluster in clusters}:
                chosen = np.flatnonzero((labels == label) == same_label)
                if len(chosen):
                    own_keys, own_vectors = keys[chosen], vectors[chosen]
                    for best in found:
                        if best.cluster.label == label:
                            walk(best, own_keys, own_vectors)
        for best in found:
            at = np.nonzero(best.scores != NONE)
            yield pd.DataFrame({"anchor": best.cluster.places[at[0]], "range": at[1], "key": best.keys[at], "score": best.scores[at]})

    rows = candidates.mapInPandas(search, "anchor long, range long, key long, score long")
    order = Window.partitionBy("anchor", "range").orderBy(F.desc("score"), "key")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of the batches, CANDIDATES or a few more at a time."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += len(batch)
        if rows >= CANDIDATES:
            yield pd.concat(held, ignore_index=True)
            held, rows = [], 0
    if rows:
        yield pd.concat(held, ignore_index=True)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    key: str = "vec_id",
    vector: str = "vector",
    label: str = "label",
    positives: int = 5,
    negatives: int = 3,
    percent: tuple[int, int] = (50, 95),
) -> DataFrame:
    """Hard negatives of every anchor and positive.

    ``vector`` is an array of whole numbers, ``is_anchor`` a condition on the
    columns of ``vectors``. A score is the inner product with the anchor; equal
    scores are ordered by key. An anchor's positives are the first ``positives``
    other rows of its label. For each of them, the result holds the first
    ``negatives`` rows of other labels that score between the two ``percent`` of the
    positive's score: anchor_id, positive_id, rank (from 1), negative_id,
    positive_score, negative_score.

    Rows with a null key, label, vector or component take no part, nor do vectors
    longer than 2**26, whose products would not be exact. Missing components at the end
    count as zero. Equal rows count once, and rows with the anchor's key are never its
    partners. Other columns are not read beyond ``is_anchor``.
    """
    spark = vectors.sparkSession
    values = F.col(vector).cast("array<long>")
    rows = vectors.select(
        F.col(key).cast("long").alias("key"), F.col(label).cast("long").alias("label"), values.alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    ).dropna()
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    rows = rows.where(~F.exists("vector", lambda x: x.isNull())).where(square <= LONGEST**2)
    counted = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    width = counted[1] or 0
    tasks = max(spark.sparkContext.defaultParallelism, -(-counted[0] // CANDIDATES))
    filled = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector")))
    rows = rows.withColumn("vector", filled).repartition(tasks, "key").dropDuplicates()
    rows = written(rows, "labelled-vectors")
    candidates = rows.select("key", "label", "vector")
    anchors = rows.where("is_anchor").drop("is_anchor")
    blocks = -(-anchors.count() // ANCHORS)
    path = work_path(spark, "hard-negatives")
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    spark.createDataFrame([], schema).write.parquet(path)
    for number in range(blocks):
        block = anchors.where(F.pmod(F.xxhash64("key"), F.lit(blocks)) == number).toPandas()
        if not len(block) or not width:
            continue
        every = np.full((len(block), 1), LEAST), np.full((len(block), 1), MOST)
        near = _search(candidates, make_clusters(block, *every), positives, same_label=True).toPandas()
        place, rank = near["anchor"].to_numpy(), near["rank"].to_numpy() - 1
        low, high = np.full((len(block), positives), 1), np.zeros((len(block), positives), np.int64)
        low[place, rank] = -(-percent[0] * near["score"].to_numpy() // 100)
        high[place, rank] = percent[1] * near["score"].to_numpy() // 100
        hard = _search(candidates, make_clusters(block, low, high), negatives, same_label=False)
        pairs = pd.DataFrame({"anchor": place, "range": rank, "anchor_id": block["key"].to_numpy()[place], "positive_id": near["key"], "positive_score": near["score"]})
        pairs = spark.createDataFrame(pairs, "anchor long, range long, anchor_id long, positive_id long, positive_score long")
        hard.join(F.broadcast(pairs), ["anchor", "range"]).select(
            "anchor_id", "positive_id", "rank", F.col("key").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
        ).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)
