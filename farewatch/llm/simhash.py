"""Near-duplicate texts by 64-bit SimHash and multi-index hashing.

A text's fingerprint is the bitwise majority of the XXH64 hashes of its word
shingles. Fingerprints at most ``max_distance`` bits apart are linked. They are
found through one table per fingerprint segment: if two fingerprints differ in
k bits, one of m segments differs in at most k/m of them, so looking up every
value that near a segment's own value finds each link. Where that takes two flipped
bits or more, both fingerprints go half of the way and meet. Candidates are
verified on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farewatch.llm.shared import components, written

SEED = 42


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of one text; texts without words get 0.

    A-Z are lowered; words are runs without ASCII white space. Fewer words than
    a shingle make one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), np.uint64)
    bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, key: str, text: str, shingle_words: int) -> DataFrame:
    """(key, fingerprint) of each row; the fingerprint is a signed long."""

    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            values = np.array([fingerprint(t, shingle_words) for t in texts], np.uint64)
            yield pd.Series(values.view(np.int64))

    return docs.select(F.col(key), F.pandas_udf(hashed, "long")(F.col(text)).alias("fingerprint"))


def segment_count(n: int, max_distance: int) -> int:
    """Segments about log2(n) bits long keep tables selective at any size.

    More than ``max_distance`` + 1 are never needed: one of those is equal.
    """
    return min(max_distance + 1, max(2, 64 // max(1, (n - 1).bit_length())))


def flips(bits: int, radius: int) -> list[int]:
    """Masks that flip up to ``radius`` of ``bits`` bits; the first one flips none."""
    return [sum(1 << b for b in chosen) for size in range(radius + 1) for chosen in combinations(range(bits), size)]


def _lookups(prints: DataFrame, segments: int, radius: int, name: str) -> DataFrame:
    """(name, segment, value, from): each segment's value and all values within ``radius`` bits of it."""
    cuts = [64 * i // segments for i in range(segments + 1)]
    near = []
    for i, (low, high) in enumerate(zip(cuts, cuts[1:])):
        value = F.shiftrightunsigned("fingerprint", low).bitwiseAND(F.lit((1 << high - low) - 1 if high - low < 64 else -1))
        masks = F.array(*(F.lit(m - (1 << 64) if m >> 63 else m).cast("long") for m in flips(high - low, radius)))
        near.append(F.transform(masks, _flip(i, value)))
    return prints.select(F.col("fingerprint").alias(name), F.explode(F.flatten(F.array(*near))).alias("k")).select(name, "k.*")


def _flip(segment: int, value: Column) -> Callable[[Column], Column]:
    return lambda mask: F.struct(
        F.lit(segment).alias("segment"), value.bitwiseXOR(mask).alias("value"), value.alias("from")
    )


def near_fingerprints(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links (a, b) between the distinct longs ``fingerprint`` of ``prints``; some come twice."""
    segments = segment_count(prints.count(), max_distance)
    radius = max_distance // segments
    probes = _lookups(prints, segments, (radius + 1) // 2, "a")
    table = _lookups(prints, segments, radius // 2, "b").drop("from")
    first = F.col("a") < F.col("b")
    if radius == 1:
        # Of two different segment values only the smaller one looks up the other.
        probes = probes.where("value >= from")
        first = first | (F.col("value") != F.col("from"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance
    return probes.join(table, ["segment", "value"]).where(near & first).select("a", "b")


def near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4,
) -> DataFrame:
    """One row per row of ``docs``: key, ``fingerprint`` (long), ``component_id``.

    ``component_id`` is the smallest key that links reach, the row's own
    included. Rows with equal fingerprints are one node from the start, so a
    group of copies of any size costs one row in the tables. Null and empty
    texts share fingerprint zero and link like any other; repeated rows each
    keep their row. Other columns of ``docs`` are not read.
    """
    rows = written(fingerprints(docs, key, text, shingle_words), "fingerprints")
    nodes = written(rows.groupBy("fingerprint").agg(F.min(key).alias("first")), "distinct-fingerprints")
    roots = components(near_fingerprints(nodes, max_distance))
    linked = roots.join(nodes, roots.node == nodes.fingerprint)
    smallest = linked.groupBy("root").agg(F.min("first").alias("component_id"))
    grouped = linked.join(smallest, "root").select("fingerprint", "component_id")
    owners = nodes.join(grouped, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component_id", "first").alias("component_id")
    )
    return rows.join(owners, "fingerprint").select(key, "fingerprint", "component_id")


def without_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4,
) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: that of the smallest key.

    Rows with equal key and text are one document. Rows with a null key are
    no one's duplicate, except of equal rows.
    """
    groups = near_duplicates(docs, key, text, shingle_words, max_distance)
    extra = groups.where(F.col("component_id") != F.col(key)).select(F.col(key).alias("extra")).distinct()
    kept = docs.join(extra, docs[key] == extra["extra"], "left_anti")
    rows = kept.select(F.struct("*").alias("row"), F.col(key).alias("key"), F.xxhash64(F.col(text)).alias("copy"))
    return rows.dropDuplicates(["key", "copy"]).select("row.*")
