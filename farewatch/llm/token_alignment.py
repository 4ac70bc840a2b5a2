"""Align the tokens of two tokenizers and count which of them end together.

A text's tokens under tokenizer A (byte-level BPE) and B (BPE over pieces, with
byte fallback) are laid over its bytes. Where a token of both ends, a group of
tokens closes and the two ending tokens are linked.

Links are counted over the whole corpus. Of two tokens that end together, one's
bytes are the end of the other's, so the vocabularies alone say which distinct pairs
can ever link: some hundred thousand, however large the corpus. A minimal perfect
hash gives each pair a place of its own in a dense count vector, and the pair stored
there verifies the lookup. Every task fills one vector, the vectors are summed in
a tree, and a second pass aligns the texts again and looks up the counts. Both passes
align each distinct word of a block of texts once.
"""

from __future__ import annotations

import json
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farewatch.llm.packing import byte_letters
from farewatch.llm.shared import written

VOCABULARIES = ("byte_bpe_50k.json", "piece_bpe_32k.model")
#: How tokenizer A splits a text before it merges bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Both tokenizers start a new token at a single space between two visible characters.
CUT = re.compile(r" (?<=\S )(?=\S)")
#: Characters aligned at once, and characters of text whose distinct words are aligned together.
PART, BLOCK = 1_000_000, 20_000_000
#: Vectors added by one task of the tree.
FAN_IN = 16


def token_bytes(folder: str) -> tuple[list[bytes], list[bytes]]:
    """The bytes each token stands for, by id, under A and under B."""
    with open(os.path.join(folder, VOCABULARIES[0]), encoding="utf-8") as file:
        vocabulary = json.load(file)
    special = {token["id"] for token in vocabulary["added_tokens"]}
    letters = byte_letters()
    first = [b""] * len(vocabulary["model"]["vocab"])
    for token, token_id in vocabulary["model"]["vocab"].items():
        if token_id not in special:
            first[token_id] = bytes(letters[letter] for letter in token)
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, VOCABULARIES[1]))
    pieces = [(model.id_to_piece(i), model.is_byte(i)) for i in range(model.get_piece_size())]
    return first, [bytes([int(p[3:-1], 16)]) if is_byte else p.replace("▁", " ").encode() for p, is_byte in pieces]


def pair_key(a, b):
    """One number for a pair of token ids, or for arrays of them."""
    return a << 32 | b


def linkable_pairs(first: list[bytes], second: list[bytes]) -> np.ndarray:
    """Keys of all pairs of which one token's bytes are the end of the other's."""
    keys = set()
    by_bytes: tuple[dict, dict] = (defaultdict(list), defaultdict(list))
    for side, tokens in zip(by_bytes, (first, second)):
        for token_id, data in enumerate(tokens):
            side[data].append(token_id)
    for a, data in enumerate(first):
        keys.update(pair_key(a, b) for start in range(len(data)) for b in by_bytes[1].get(data[start:], ()))
    for b, data in enumerate(second):
        keys.update(pair_key(a, b) for start in range(len(data)) for a in by_bytes[0].get(data[start:], ()))
    return np.array(sorted(keys), np.uint64)


class PairTable:
    """Minimal perfect hash of distinct keys onto 0 to n - 1.

    A level has two places for each key that is left. Keys alone in their place are
    numbered there, the others go on to the next level.
    """

    def __init__(self, keys: np.ndarray):
        self.levels: list[np.ndarray] = []
        self.keys = np.empty_like(keys)
        left, numbered = keys, 0
        while len(left):
            place = _scattered(left, len(self.levels), 2 * len(left))
            alone = np.bincount(place, minlength=2 * len(left)) == 1
            numbers = np.where(alone, numbered + np.cumsum(alone) - 1, -1).astype(np.int32)
            self.levels.append(numbers)
            done = alone[place]
            self.keys[numbers[place[done]]] = left[done]
            numbered += int(done.sum())
            left = left[~done]

    def places(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; a key that is not in the table is an error."""
        found = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for level, numbers in enumerate(self.levels):
            found[left] = numbers[_scattered(keys[left], level, len(numbers))]
            left = left[found[left] < 0]
        if len(left) or (self.keys[found] != keys).any():
            raise KeyError("a pair of tokens that cannot end together")
        return found


def _scattered(keys: np.ndarray, level: int, places: int) -> np.ndarray:
    """Places of the keys by a 64-bit mix, another one for each level."""
    x = keys + np.uint64(0x9E3779B97F4A7C15 * (level + 1) % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((x ^ (x >> np.uint64(31))) % np.uint64(places)).astype(np.int64)


def text_parts(text: str, size: int = PART) -> Iterator[str]:
    """The text in parts that both tokenizers encode as they encode the whole.

    The space between two parts belongs to neither: both tokenizers are given a
    space before each part.
    """
    begin = 0
    while begin < len(text):
        cut = CUT.search(text, begin + size) if len(text) - begin > size else None
        yield text[begin : cut.start() if cut else len(text)]
        begin = cut.end() if cut else len(text)


class Aligner:
    """Both tokenizers of one task."""

    def __init__(self, folder: str):
        self.tokens = token_bytes(folder)
        if any(re.search(rb"[^ ] ", data) for data in self.tokens[1]):
            raise ValueError("the second vocabulary has tokens that reach over a space")
        self.lengths = [np.array([len(data) for data in side]) for side in self.tokens]
        # The ids of this vocabulary are in the order of its merges.
        ranks = {data: token_id for token_id, data in enumerate(self.tokens[0]) if data}
        self.first = tiktoken.Encoding("first", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, VOCABULARIES[1]))

    def align(self, text: str | None) -> list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """For each part of the text: ids of A, ids of B, and the places in each where both end.

        Empty if the text is, or if the tokens do not give back its bytes.
        """
        aligned = []
        for part in text_parts(text or ""):
            data = b" " + part.encode()
            pieces = self.second.encode(part)
            # A merges the text's own bytes, so only B can fail to give them back.
            if b"".join(map(self.tokens[1].__getitem__, pieces)) != data:
                return []
            ids = np.array(self.first.encode_ordinary(" " + part)), np.array(pieces)
            ends = [length[row].cumsum() for length, row in zip(self.lengths, ids)]
            closed = np.zeros((2, len(data) + 1), bool)
            closed[0, ends[0]] = closed[1, ends[1]] = True
            both = closed[0] & closed[1]
            aligned.append((*ids, *(np.flatnonzero(both[end]) for end in ends)))
        return aligned


class Words:
    """The tokens of all distinct words of some texts, one word behind the other.

    Both tokenizers start a new token at a space between two words, so a text's
    tokens are those of its words, each with the space before it.
    """

    def __init__(self, aligner: Aligner, texts: list[str | None]):
        number: defaultdict[str, int] = defaultdict(count().__next__)
        #: The words of each text, by number; None for a text without tokens.
        self.texts = [np.array([number[word] for word in CUT.split(text)], np.int32) if text else None for text in texts]
        words = list(number)
        # White space at the edge of a text would run into the space between two words.
        edge = np.array([word != word.strip() for word in words], bool)
        #: Number of each word, in the order of the tokens.
        self.order = np.argsort(edge, kind="stable")
        inner = len(words) - int(edge.sum())

        def aligned() -> list[list]:
            runs = [" ".join([words[i] for i in self.order[:inner]])] if inner else []
            return [aligner.align(run) for run in [*runs, *(words[i] for i in self.order[inner:])]]

        parts = aligned()
        if not all(parts):
            lost = np.array(self._lost(aligner, words))
            self.texts = [None if text is None or lost[text].any() else text for text in self.texts]
            # Texts with such words have no tokens, so any other word may stand in.
            words = [("a " if at_edge else "a") if gone else word for word, gone, at_edge in zip(words, lost, edge)]
            parts = aligned()
        parts = [part for run in parts for part in run] or [(np.empty(0, np.int64),) * 4]
        shifts = [np.cumsum([0, *(len(part[side]) for part in parts[:-1])]) for side in (0, 1)]
        self.a, self.b = (np.concatenate([part[side] for part in parts]) for side in (0, 1))
        self.last_a, self.last_b = (
            np.concatenate([part[side + 2] + shift for part, shift in zip(parts, shifts[side])]) for side in (0, 1)
        )
        ends = np.cumsum([len(words[i].encode()) + 1 for i in self.order])
        #: The word that each link lies in, by its place in ``order``.
        self.word_of_link = np.searchsorted(ends, aligner.lengths[0][self.a].cumsum()[self.last_a])

    @staticmethod
    def _lost(aligner: Aligner, words: list[str]) -> list[bool]:
        """For each word, whether the tokens do not give back its bytes; only those of B can fail to."""
        token = aligner.tokens[1].__getitem__
        pieces = aligner.second.encode(words, num_threads=1)
        return [b"".join(map(token, ids)) != b" " + word.encode() for word, ids in zip(words, pieces)]

    def links(self) -> np.ndarray:
        return pair_key(self.a[self.last_a], self.b[self.last_b]).astype(np.uint64)

    def per_word(self, values: np.ndarray) -> np.ndarray:
        """Sums of whole ``values`` of the links, by number of the word."""
        total = np.concatenate([[0], np.cumsum(values)])
        bounds = np.searchsorted(self.word_of_link, np.arange(len(self.order) + 1))
        sums = np.empty(len(self.order), np.int64)
        sums[self.order] = np.diff(total[bounds])
        return sums


class GroupWriter:
    """Groups of aligned tokens as text: ``a1,a2|b1;a3|b2,b3``, ids of A before those of B."""

    def __init__(self, tokens: tuple[list[bytes], list[bytes]]):
        ids = [np.array([str(i) for i in range(len(side))], object) for side in tokens]
        self.inner = [side + "," for side in ids]
        self.last = [ids[0] + "|", ids[1] + ";"]

    def write(self, words: Words) -> np.ndarray:
        """The groups of each word, by its number."""
        a, b, last_a, last_b = words.a, words.b, words.last_a, words.last_b
        written_ids = [self.inner[0][a], self.inner[1][b]]
        written_ids[0][last_a], written_ids[1][last_b] = self.last[0][a[last_a]], self.last[1][b[last_b]]
        closing = last_b[np.flatnonzero(np.diff(words.word_of_link, append=-1))]
        written_ids[1][closing] += "\n"
        sizes_a, sizes_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
        row = np.empty(len(a) + len(b), object)
        row[np.arange(len(a)) + np.repeat(last_b + 1 - sizes_b, sizes_a)] = written_ids[0]
        row[np.arange(len(b)) + np.repeat(last_a + 1, sizes_b)] = written_ids[1]
        groups = np.empty(len(words.order), object)
        groups[words.order] = "".join(row.tolist()).split("\n")[:-1]
        return groups


def text_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of the batches in blocks of about BLOCK characters of text."""
    for batch in batches:
        begin = size = 0
        for i, value in enumerate(batch["text"], 1):
            size += len(value or "")
            if size > BLOCK or i == len(batch):
                yield batch.iloc[begin:i]
                begin, size = i, 0


def link_counts(docs: DataFrame, table: PairTable, text: str = "text", folder: str | None = None) -> np.ndarray:
    """How often each pair of ``table`` links in all texts, by its place there."""

    def count_links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = Aligner(folder or os.environ["TOKENIZER_DIR"])
        total = np.zeros(len(table.keys), np.int64)
        for block in text_blocks(batches):
            words = Words(aligner, block["text"].tolist())
            met = [text for text in words.texts if text is not None]
            if met:
                times = np.bincount(np.concatenate(met), minlength=len(words.order))
                np.add.at(total, table.places(words.links()), times[words.order][words.word_of_link])
        yield pd.DataFrame({"counts": [total.tobytes()]})

    def add(vectors: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(data, np.int64) for data in vectors["counts"])
        return pd.DataFrame({"part": [vectors["part"].iloc[0] // FAN_IN], "counts": [total.tobytes()]})

    vectors = docs.select(F.col(text).alias("text")).mapInPandas(count_links, "counts binary")
    vectors = written(vectors.select(F.spark_partition_id().cast("long").alias("part"), "counts"), "link-counts")
    last = vectors.agg(F.max("part")).first()[0]
    if last is None:
        return np.zeros(len(table.keys), np.int64)
    while last:
        vectors = vectors.groupBy(F.floor(F.col("part") / FAN_IN)).applyInPandas(add, "part long, counts binary")
        last //= FAN_IN
    return np.frombuffer(vectors.first()["counts"], np.int64)


def align_tokens(docs: DataFrame, key: str = "doc_id", text: str = "text", folder: str | None = None) -> DataFrame:
    """One row per row of ``docs``: how its tokens under both tokenizers meet.

    Columns: the key, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links``,
    ``n_best`` (links whose count over the corpus is the highest of their token of
    B, ties included), ``count_sum`` (over the links) and ``groups`` (all token ids,
    as ``a1,a2|b1;a3|b2,b3``).

    ``folder`` holds both vocabularies and defaults to the one that TOKENIZER_DIR
    names on each machine. Null and empty texts, and texts whose bytes the tokens do
    not give back, have no tokens: zeros and an empty ``groups``; they count for
    nothing. Repeated rows each count and keep their row; other columns are not read.
    """
    first, second = token_bytes(folder or os.environ["TOKENIZER_DIR"])
    table = PairTable(linkable_pairs(first, second))
    counts = link_counts(docs, table, text, folder)
    token = (table.keys & np.uint64(0xFFFFFFFF)).astype(np.int64)
    highest = np.zeros(len(second), np.int64)
    np.maximum.at(highest, token, counts)
    best = counts == highest[token]

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = Aligner(folder or os.environ["TOKENIZER_DIR"])
        writer = GroupWriter(aligner.tokens)
        names = ["key", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
        for block in text_blocks(batches):
            words = Words(aligner, block["text"].tolist())
            places = table.places(words.links())
            links = words.per_word(np.ones(len(places), np.int64))
            tokens = (words.per_word(np.diff(last, prepend=-1)) for last in (words.last_a, words.last_b))
            sums = np.stack([*tokens, links, links, words.per_word(best[places]), words.per_word(counts[places])])
            groups = writer.write(words)
            rows, size = [], 0
            for key_value, text_words in zip(block["key"], words.texts):
                if text_words is None:
                    rows.append((key_value, *[0] * 6, ""))
                    continue
                rows.append((key_value, *sums[:, text_words].sum(axis=1).tolist(), "".join(groups[text_words].tolist())[:-1]))
                size += len(rows[-1][-1])
                if size > 8_000_000:
                    yield pd.DataFrame(rows, columns=names)
                    rows, size = [], 0
            yield pd.DataFrame(rows, columns=names)

    kind = docs.schema[key].dataType.simpleString()
    found = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInPandas(
        look_up,
        f"key {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string",
    )
    return found.withColumnRenamed("key", key)
