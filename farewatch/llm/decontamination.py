"""Find benchmark passages in documents, also with a few edits.

If a passage of m characters occurs with at most k edits, the two share at
least m - q + 1 - k*q character q-grams, all on nearby diagonals (place in the
document minus place in the passage). Shared q-grams are counted in overlapping
diagonal bands; bands that reach the bound are aligned and kept if the edits
stay within the budget.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of the table that tells most q-grams without a match at once.
SIEVE_BITS = 20


def normalize(text: str | None) -> str:
    """Lower case, with each run of white space as one space."""
    return " ".join((text or "").lower().split())


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def gram_hashes(codes: np.ndarray, q: int) -> np.ndarray:
    """A 64-bit hash of each q-gram, in order."""
    n = len(codes) - q + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    factor = np.uint64(0x9E3779B97F4A7C15)
    wide = codes.astype(np.uint64)
    hashes = wide[:n].copy()
    for i in range(1, q):
        hashes *= factor
        hashes += wide[i : i + n]
    hashes ^= hashes >> np.uint64(32)
    hashes *= factor  # spreads the last characters to the upper bits
    return hashes


def align(passage: np.ndarray, region: np.ndarray, budget: int) -> tuple[int, int] | None:
    """Fewest edits of ``passage`` against any part of ``region``, and that part's end.

    Works in the band of diagonals that the region leaves; None beyond ``budget``.
    """
    m = len(passage)
    # Room on both sides, as edits shift the diagonal either way.
    width = max(1, len(region) - m + 1 + 2 * budget)
    padded = np.full(max(m + width, budget + len(region)), np.uint32(0xFFFFFFFF))
    padded[budget : budget + len(region)] = region
    steps = np.arange(width)
    costs = np.zeros(width, np.int64)
    for i in range(m):
        next_costs = costs + (padded[i : i + width] != passage[i])
        next_costs[:-1] = np.minimum(next_costs[:-1], costs[1:] + 1)
        costs = np.minimum.accumulate(next_costs - steps) + steps
        if costs.min() > budget:
            return None
    best = int(costs.argmin())
    return int(costs[best]), min(max(m + best - budget, 0), len(region))


class PassageIndex:
    """Q-grams of a block of passages, with each passage's edit budget and bound."""

    def __init__(self, ids: list, texts: list[str | None], q: int, max_edits: float):
        self.q, self.ids = q, ids
        self.texts = [normalize(t) for t in texts]
        self.codes = [code_points(t) for t in self.texts]
        sizes = np.array([len(c) for c in self.codes], np.int64)
        # Shorter passages get a smaller budget, so that the bound stays positive.
        self.budget = np.clip(np.minimum((sizes * max_edits).astype(np.int64), (sizes - q) // q), 0, None)
        self.bound = sizes - q + 1 - self.budget * q
        self.longest = int(sizes.max(initial=0))
        grams = [gram_hashes(c, q) for c in self.codes]
        item = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
        place = np.concatenate([np.arange(len(g)) for g in grams] or [np.empty(0, np.int64)])
        hashes = np.concatenate(grams or [np.empty(0, np.uint64)])
        order = np.argsort(hashes, kind="stable")
        self.item, self.place, self.hashes = item[order], place[order], hashes[order]
        # Entries are sorted by hash, so those of one slot (the upper bits) adjoin.
        self.start = np.searchsorted(self._slot(self.hashes), np.arange((1 << SIEVE_BITS) + 1))
        self.sieve = np.diff(self.start) > 0

    @staticmethod
    def _slot(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - SIEVE_BITS)).astype(np.int64)

    def matches(self, text: str | None) -> list[tuple]:
        """(passage id, start, end, edits) for each occurrence in the normalized text."""
        text = normalize(text)
        codes = code_points(text)
        hashes = gram_hashes(codes, self.q)
        slots = self._slot(hashes)
        at = np.flatnonzero(self.sieve[slots])
        first = self.start[slots[at]]
        count = self.start[slots[at] + 1] - first
        entry = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
        at = np.repeat(at, count)
        same = self.hashes[entry] == hashes[at]
        at, entry = at[same], entry[same]
        if not len(at):
            return []
        item = self.item[entry]
        diagonal = at - self.place[entry] + self.longest
        # Bands are two steps wide and start at every step, so any run of
        # diagonals as wide as the budget lies within one of them.
        step = self.budget[item] + 1
        band = diagonal // step
        span = len(codes) + self.longest + 2
        keys, shared = np.unique(np.concatenate([item * span + band, item * span + np.maximum(band - 1, 0)]), return_counts=True)
        kept = keys[shared >= np.maximum(1, self.bound[keys // span])]
        hits: dict[tuple, tuple] = {}
        for t, b in zip((kept // span).tolist(), (kept % span).tolist()):
            m, budget = len(self.codes[t]), int(self.budget[t])
            low = max(0, b * (budget + 1) - self.longest)
            high = (b + 2) * (budget + 1) - self.longest + m + budget
            exact = text.find(self.texts[t], low, high)
            if exact >= 0:
                hits[t, exact + m] = (self.ids[t], exact, exact + m, 0)
            elif budget and (near := align(self.codes[t], codes[low:high], budget)):
                end = low + near[1]
                # Aligned backwards from its end, the passage's own start is where that ends.
                back = align(self.codes[t][::-1], codes[max(0, end - m - budget) : end][::-1], budget)
                start = end - back[1] if back else max(0, end - m)
                hits.setdefault((t, end), (self.ids[t], start, end, near[0]))
        return _distinct(list(hits.values()))


def _distinct(hits: list[tuple]) -> list[tuple]:
    """The best of the hits that adjoining bands report for one occurrence."""
    best: list[tuple] = []
    for hit in sorted(hits, key=lambda h: (h[3], h[1])):
        if not any(h[0] == hit[0] and h[1] < hit[2] and hit[1] < h[2] for h in best):
            best.append(hit)
    return best


def passage_blocks(passages: DataFrame, key: str, text: str, block_chars: int) -> Iterator[tuple[list, list]]:
    """(ids, texts) blocks of about ``block_chars`` characters, so that each can be sent to all tasks."""
    ids, texts, size = [], [], 0
    for row in passages.select(F.col(key), F.col(text)).toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        size += len(row[1] or "")
        if size >= block_chars:
            yield ids, texts
            ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def _search(ids: list, block: list, q: int, max_edits: float):
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = PassageIndex(ids, block, q, max_edits)
        for batch in batches:
            rows = [(doc, *hit) for doc, t in zip(batch["doc"], batch["text"]) for hit in index.matches(t)]
            yield pd.DataFrame(rows, columns=["doc", "passage", "start", "end", "edits"])

    return search


def _clean(ids: list, block: list, q: int, max_edits: float):
    def clean(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        index = PassageIndex(ids, block, q, max_edits)
        for texts in batches:
            yield pd.Series([not index.matches(t) for t in texts], dtype=bool)

    return F.pandas_udf(clean, "boolean")


def benchmark_matches(
    docs: DataFrame,
    passages: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    passage_key: str = "item_id",
    passage_text: str = "text",
    q: int = 8,
    max_edits: float = 0.1,
    block_chars: int = 2_000_000,
) -> DataFrame:
    """(document key, passage key, start, end, edits), one row per occurrence.

    Places count characters of the normalized text (lower case, single spaces).
    ``max_edits`` is the edit budget as a share of the passage's length. All
    documents are searched whole for all passages, one block of passages at a
    time. Passages under ``q`` characters, null ones included, match nothing;
    repeated rows of either side are reported each on its own.
    """
    kinds = [docs.schema[key].dataType.simpleString(), passages.schema[passage_key].dataType.simpleString()]
    schema = f"doc {kinds[0]}, passage {kinds[1]}, start long, end long, edits long"
    texts = docs.select(F.col(key).alias("doc"), F.col(text).alias("text"))
    found = docs.sparkSession.createDataFrame([], schema)
    for ids, block in passage_blocks(passages, passage_key, passage_text, block_chars):
        found = found.unionByName(texts.mapInPandas(_search(ids, block, q, max_edits), schema))
    return found.withColumnsRenamed({"doc": key, "passage": passage_key})


def without_matches(
    docs: DataFrame,
    passages: DataFrame,
    text: str = "text",
    passage_key: str = "item_id",
    passage_text: str = "text",
    q: int = 8,
    max_edits: float = 0.1,
    block_chars: int = 2_000_000,
) -> DataFrame:
    """The rows of ``docs`` in which no passage occurs; no row moves."""
    for ids, block in passage_blocks(passages, passage_key, passage_text, block_chars):
        docs = docs.where(_clean(ids, block, q, max_edits)(F.col(text)))
    return docs
